"""Landed API calls to typed rows.

A landed call is one row of ``fixture_calls`` or ``stat_calls``: the request,
the HTTP status and the raw body. These operators classify each call, parse
the bodies of successful ones and flatten them into one row per listed
fixture or per team element. All of it is row-local: no operator here
shuffles except the de-duplication of calls landed twice, which runs on the
narrow parsed rows rather than on the raw bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline import schema
from touchline.functions.values import (
    NULL_KIND,
    TEXT_KIND,
    clean_values,
    convert_cleaned,
    parse_kickoff,
    percent_number,
    plain_decimal_text,
)

# A member "value" holding a valid JSON number. Inside a string its quotes would be escaped.
_NUMBER_VALUE = r'"value"\s*:\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])'
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


# Bodies are exploded with the outer generator and filtered afterwards: for
# a plain explode the optimizer infers a size filter on the array and copies
# the whole JSON parse into it, parsing every body twice.


def _parse_objects(body: Column, body_schema: str) -> Column:
    """The objects of a body: one for a good body, which is a JSON object and nothing else.

    The parser stops at the end of an object but reads a list to its end, so
    the body is read as a list's only element. Members of an unexpected type
    are NULL; any other fault makes the whole list NULL.
    """
    return F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"ARRAY<STRUCT<{body_schema}>>", _PARSE_OPTIONS)


def _classified(calls: DataFrame, body_schema: str | None) -> DataFrame:
    """Adds ``ok``, ``error_code`` and ``response`` (NULL unless ok) to each call.

    A call is ok when its status is 200 and its body is a JSON object. The
    body is parsed once, in a projection of its own that later steps refer
    to by name (no filter sits above it, so nothing copies the parse into a
    pushed-down predicate).
    """
    status = F.col("http_status")
    # Without a body schema the parse names no member, so nothing is built.
    objects = _parse_objects(F.col("body"), body_schema or "_no_member: STRING")
    with_parse = calls.select("*", F.when(status == 200, objects).alias("_parsed"))
    only = F.get("_parsed", F.lit(0))
    ok = F.coalesce((F.size("_parsed") == 1) & only.isNotNull(), F.lit(False))
    error_code = (
        F.when(F.col("ok"), F.lit(None).cast("string"))
        .when(status == 429, F.lit(schema.QUOTA_EXCEEDED))
        .when(status.isNull() | (status == 200), F.lit(schema.ATTEMPTS_EXHAUSTED))
        .otherwise(status.cast("string"))
    )
    response = [F.when(F.col("ok"), only["response"]).alias("response")] if body_schema else []
    return with_parse.select("*", ok.alias("ok")).select(*calls.columns, "ok", error_code.alias("error_code"),
                                                          *response)


def classify_fixture_calls(fixture_calls: DataFrame) -> DataFrame:
    """Landed fixtures calls with ``ok``, ``error_code`` and parsed ``response``."""
    return _classified(fixture_calls, schema.FIXTURES_BODY)


def classify_stat_calls(stat_calls: DataFrame, body_schema: str = schema.STATS_BODY) -> DataFrame:
    """Landed statistics calls with ``ok``, ``error_code`` and parsed ``response``."""
    return _classified(stat_calls, body_schema)


def classify_calls(calls: DataFrame) -> DataFrame:
    """Landed calls of either endpoint with ``ok`` and ``error_code`` only."""
    return _classified(calls, None)


def call_outcomes(fixture_calls: DataFrame, stat_calls: DataFrame) -> DataFrame:
    """One row per distinct call: endpoint, status, ok flag and error code.

    200 with a JSON object body is a success, even with an ``errors`` member
    or an empty ``response``; 429 is quota exceeded; no response, or a 200
    whose body is missing or not a JSON object, is attempts exhausted; any
    other status is its own code as text.
    """
    def outcome(calls: DataFrame, endpoint: str) -> DataFrame:
        return (
            classify_calls(calls.select("call_id", "http_status", "body"))
            .select("call_id", F.lit(endpoint).alias("endpoint"), "http_status", "ok", "error_code")
        )

    both = outcome(fixture_calls, schema.FIXTURES_ENDPOINT).unionByName(
        outcome(stat_calls, schema.STATS_ENDPOINT)
    )
    # Copies of a call are identical rows; the shuffle carries only this
    # narrow projection, never the bodies.
    return both.dropDuplicates(["call_id"])


# Columns of one parsed fixture listing, in output order.
FIXTURE_COLUMNS = [
    "call_id", "position", "fixture_id", "kickoff", "status", "round", "season",
    "home_team_id", "home_team", "away_team_id", "away_team", "home_goals", "away_goals",
]


def fixture_listings(fixture_calls: DataFrame, keep: list[str] | None = None,
                     with_empty_calls: bool = False) -> DataFrame:
    """One row per element of ``response`` of each ok fixtures call.

    Carries the 0-based ``position`` in the list, the raw ``date`` text, the
    parsed zoneless ``kickoff`` and the flattened fixture fields; a missing
    branch or an explicit JSON null gives NULL. ``keep`` names request
    columns (such as ``landed_at``) to carry along. Calls landed twice give
    their rows twice; :func:`fixture_feed` removes the copies. With
    ``with_empty_calls`` an ok call listing nothing still gives one row,
    with a NULL ``position``, so that one parse serves both the calls and
    their listings.
    """
    extra = [F.col(c) for c in (keep or [])]
    exploded = (
        classify_fixture_calls(fixture_calls)
        .select("call_id", "ok", *extra, F.posexplode_outer("response").alias("position", "f"))
        .where(F.col("position").isNotNull() | (F.col("ok") & F.lit(with_empty_calls)))
    )
    return exploded.select(
        "call_id",
        *extra,
        F.col("position").cast("int").alias("position"),
        F.col("f.fixture.id").alias("fixture_id"),
        F.col("f.fixture.date").alias("date"),
        parse_kickoff(F.col("f.fixture.date")).alias("kickoff"),
        F.col("f.fixture.status.short").alias("status"),
        F.col("f.league.round").alias("round"),
        F.col("f.league.season").alias("season"),
        F.col("f.teams.home.id").alias("home_team_id"),
        F.col("f.teams.home.name").alias("home_team"),
        F.col("f.teams.away.id").alias("away_team_id"),
        F.col("f.teams.away.name").alias("away_team"),
        F.col("f.goals.home").alias("home_goals"),
        F.col("f.goals.away").alias("away_goals"),
    )


def fixture_feed(fixture_calls: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parsed fixtures: one row per listing of an ok call, copies removed.

    Key ``(call_id, position)``; a fixture listed twice, in one call or in
    several, keeps one row per listing.
    """
    rows = fixture_listings(fixture_calls, keep).dropDuplicates(["call_id", "position"])
    return rows.select(*FIXTURE_COLUMNS, "date", *(keep or []))


def round_fixtures(fixture_calls: DataFrame, league_id: int = 900, season: int = 2024,
                   round_name: str | None = None) -> DataFrame:
    """Fixtures of one league and season, optionally one round.

    The request columns decide, not the league inside the body; without a
    round, calls for any round and whole-season calls all count. The filter
    runs before parsing, so it reaches the Parquet scan.
    """
    wanted = (F.col("league_id") == league_id) & (F.col("season") == season)
    if round_name is not None:
        wanted = wanted & (F.col("round") == round_name)
    return fixture_feed(fixture_calls.where(wanted)).select(*FIXTURE_COLUMNS)


def _last_entry(statistics: Column, label: str) -> Column:
    """The last entry of ``statistics`` with this exact label, or NULL."""
    return F.try_element_at(F.filter(statistics, lambda s: s["type"] == F.lit(label)), F.lit(-1))


STAT_COLUMNS = ["call_id", "position", "match_id", "team_id", "team_name",
                *schema.METRIC_COLUMNS, "unconvertible"]


def stat_elements(stat_calls: DataFrame, keep: list[str] | None = None,
                  with_empty_calls: bool = False, body_schema: str = schema.STATS_BODY) -> DataFrame:
    """One row per team element of each ok statistics call (copies kept).

    ``match_id`` comes from the request row, not the body. Columns:
    ``call_id``, the ``keep`` columns, ``position``, ``match_id``,
    ``team_id``, ``team_name`` and ``statistics`` (the raw entry list).
    ``with_empty_calls`` works as in :func:`fixture_listings`.
    """
    extra = [F.col(c) for c in (keep or [])]
    exploded = (
        classify_stat_calls(stat_calls, body_schema)
        .select("call_id", "ok", "match_id", *extra, F.posexplode_outer("response").alias("position", "e"))
        .where(F.col("position").isNotNull() | (F.col("ok") & F.lit(with_empty_calls)))
    )
    return exploded.select(
        "call_id",
        *extra,
        F.col("position").cast("int").alias("position"),
        "match_id",
        F.col("e.team.id").alias("team_id"),
        F.col("e.team.name").alias("team_name"),
        F.col("e.statistics").alias("statistics"),
    )


def typed_metrics(df: DataFrame, keep: list[str]) -> DataFrame:
    """Cleans and converts the twelve VARIANT metric columns of ``df``.

    Returns ``keep``, the twelve typed metrics in column order and
    ``unconvertible``: the metrics whose cleaned value is non-NULL yet does
    not convert to the column type (those are NULL).
    """
    cleaned = clean_values(df, schema.METRIC_COLUMNS)
    typed = cleaned.select(*keep, *[x for _, name, dtype in schema.STAT_METRICS for x in (
        convert_cleaned(F.col(f"{name}__kind"), F.col(f"{name}__text"), F.col(f"{name}__number"), dtype)
        .alias(name),
        (F.col(f"{name}__kind") != NULL_KIND).alias(f"{name}__present"),
    )])
    failed = [F.when(F.col(f"{name}__present") & F.col(name).isNull(), F.lit(name)) for name in schema.METRIC_COLUMNS]
    return typed.select(*keep, *schema.METRIC_COLUMNS,
                        F.filter(F.array(*failed), lambda m: m.isNotNull()).alias("unconvertible"))


def typed_stat_rows(stat_calls: DataFrame, keep: list[str] | None = None,
                    with_empty_calls: bool = False) -> DataFrame:
    """Typed statistics rows of every landed ok call, copies not yet removed."""
    elements = stat_elements(stat_calls, keep, with_empty_calls)
    # Pick each metric's entry in its own projection so that the list is
    # filtered once per label, not once per use.
    picked = elements.select(
        "call_id", "position", "match_id", "team_id", "team_name", *(keep or []),
        *[_last_entry(F.col("statistics"), label)["value"].alias(name)
          for label, name, _ in schema.STAT_METRICS],
    )
    keys = ["call_id", "position", "match_id", "team_id", "team_name", *(keep or [])]
    return typed_metrics(picked, keys).select(*STAT_COLUMNS, *(keep or []))


def stats_feed(stat_calls: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parsed statistics: one typed row per team element of each ok call.

    The twelve kept labels feed the twelve metric columns, matched exactly;
    a repeated label takes its last entry, even a null one. Calls with an
    empty response give no rows, so their matches stay pending. Copies of a
    call landed twice are removed after typing, so the shuffle carries the
    narrow typed rows rather than the raw entry lists.
    """
    return typed_stat_rows(stat_calls, keep).dropDuplicates(["call_id", "position"])


def cleaned_stat_records(stat_calls: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Team elements of ok statistics calls with cleaned VARIANT metric values.

    The shape the statistics hand-off carries: a percentage becomes a
    number (or NULL when it does not read as one), other values pass
    through unchanged, so conversion and its failures happen at load time.
    """
    elements = stat_elements(stat_calls, keep).dropDuplicates(["call_id", "position"])
    keys = ["call_id", "position", "match_id", "team_id", "team_name", *(keep or [])]
    picked = elements.select(*keys, *[_last_entry(F.col("statistics"), label)["value"].alias(name)
                                      for label, name, _ in schema.STAT_METRICS])
    cleaned = clean_values(picked, schema.METRIC_COLUMNS)
    return cleaned.select(*keys, *[
        F.when(F.col(f"{name}__kind") == NULL_KIND, F.lit(None).cast("variant"))
        .when((F.schema_of_variant(F.col(name)) == "STRING") & (F.col(f"{name}__kind") != TEXT_KIND),
              F.try_parse_json(plain_decimal_text(F.col(f"{name}__number"))))
        .otherwise(F.col(name)).alias(name)
        for name in schema.METRIC_COLUMNS
    ])


def stat_entries(stat_calls: DataFrame) -> DataFrame:
    """Audit of kept statistics entries: raw value, cleaned value, and winner.

    One row per entry whose label is one of the twelve kept labels; ``wins``
    is true for the last entry of its label within the team element, the one
    the typed row uses. ``cleaned`` prints a cleaned percentage plainly
    (58, 57.5); other values equal ``raw``, where numbers read as they were
    written (3.0, 4.50, 1e1).
    """
    labels = F.create_map(*[x for label, name, _ in schema.STAT_METRICS for x in (F.lit(label), F.lit(name))])
    # The parser would print 4.50 as 4.5, so numbers are put in quotes before it reads them.
    quoted = stat_calls.withColumn("body", F.regexp_replace("body", _NUMBER_VALUE, '"value":"$1"'))
    elements = stat_elements(quoted, body_schema=schema.STATS_TEXT_BODY).dropDuplicates(["call_id", "position"])
    types = F.transform("statistics", lambda s: s["type"])
    entries = (
        elements.select("call_id", "position", "statistics", F.posexplode("statistics").alias("entry", "s"))
        .where(F.col("s.type").isin([label for label, _, _ in schema.STAT_METRICS]))
        .select(
            "call_id", "position", F.col("entry").cast("int").alias("entry"),
            F.col("s.type").alias("label"), F.col("s.value").alias("raw"),
            (F.size("statistics") - F.array_position(F.reverse(types), F.col("s.type"))).alias("last_index"),
        )
    )
    return entries.select(
        "call_id", "position", "entry", "label",
        F.element_at(labels, F.col("label")).alias("metric"),
        "raw",
        # Only text can end in a percent sign.
        F.when(F.col("raw").endswith("%"), plain_decimal_text(percent_number(F.col("raw"))))
        .otherwise(F.col("raw")).alias("cleaned"),
        (F.col("entry") == F.col("last_index")).alias("wins"),
    )


def empty_stat_results(stat_calls: DataFrame) -> DataFrame:
    """Matches whose ok statistics calls all returned an empty response.

    One row per non-NULL match id with at least one ok call whose response
    is missing, null or empty and no ok call with a non-empty response;
    ``empty_calls`` counts distinct such calls.
    """
    calls = (
        classify_stat_calls(stat_calls.select("call_id", "match_id", "requested_at", "http_status", "body"))
        .select("call_id", "match_id", "requested_at",
                F.when(F.col("ok"), F.coalesce(F.size("response"), F.lit(-1)) > 0).alias("has_rows"))
    )
    # A failed call's ``has_rows`` is NULL and counts nowhere; a filter on it would parse each body again.
    return (
        calls.groupBy("match_id")
        .agg(
            F.count_distinct(F.when(~F.col("has_rows"), F.col("call_id"))).alias("empty_calls"),
            F.max(F.when(~F.col("has_rows"), F.col("requested_at"))).alias("last_requested_at"),
            F.max(F.col("has_rows").cast("int")).alias("any_rows"),
        )
        .where(F.col("match_id").isNotNull() & (F.col("any_rows") == 0) & (F.col("empty_calls") > 0))
        .select("match_id", "empty_calls", "last_requested_at")
    )


def answered_matches(stat_calls: DataFrame) -> DataFrame:
    """Matches whose statistics have landed, at least in part, and the first date (``answered_on``)."""
    calls = classify_stat_calls(stat_calls, "response: ARRAY<STRUCT<_no_member: STRING>>") \
        .select("match_id", F.when(F.size("response") > 0, F.col("landed_at").cast("date")).alias("landed_on"))
    return calls.groupBy("match_id").agg(F.min("landed_on").alias("answered_on")) \
        .where(F.col("match_id").isNotNull() & F.col("answered_on").isNotNull())
