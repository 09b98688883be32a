"""Hand-off files between parsing and loading.

The fixtures hand-off holds flat fixture records; the statistics hand-off
maps a match id (as text) to the list of that match's team records. Both
are UTF-8 JSON, written with every field present (NULL as an explicit
null) and non-ASCII text as itself. New files are JSON Lines, one record
(or one match) per line, so any number of tasks can read them; a file that
is a single JSON array or a single JSON object is read too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline import schema
from touchline.sources.versions import current_version, write_new_version

FIXTURE_RECORD = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("fixture_id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("round", T.StringType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("home_team", T.StringType()),
    T.StructField("home_team_id", T.LongType()),
    T.StructField("away_team", T.StringType()),
    T.StructField("away_team_id", T.LongType()),
    T.StructField("home_goals", T.IntegerType()),
    T.StructField("away_goals", T.IntegerType()),
])
FIXTURE_RECORD_COLUMNS = [f.name for f in FIXTURE_RECORD.fields]

# A team record of the statistics hand-off: cleaned values stay JSON numbers
# or text, so a value that will not fit its column is still visible to the
# load's checks.
TEAM_RECORD_FIELDS = [("call_id", "BIGINT"), ("team_id", "BIGINT"), ("team_name", "STRING")] + [
    (name, "VARIANT") for name in schema.METRIC_COLUMNS
]
STATS_FILE_DDL = "MAP<STRING, ARRAY<STRUCT<" + ", ".join(f"{n}: {t}" for n, t in TEAM_RECORD_FIELDS) + ">>>"

_STRICT = {"mode": "FAILFAST"}  # a damaged file stops the load


def write_fixture_handoff(records: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Writes fixture records as JSON Lines in (call_id, position) order as
    the newest version under ``path``, replacing the previous export for
    every reader; returns the version folder."""
    ordered = records.select(*(partition_by or []), *FIXTURE_RECORD_COLUMNS).orderBy("call_id", "position")

    def write(writer, target):
        writer = writer.option("ignoreNullFields", "false").option("encoding", "UTF-8")
        (writer.partitionBy(*partition_by) if partition_by else writer).json(target)

    return write_new_version(ordered, path, write)


def current_handoff(spark: SparkSession, path: str) -> str:
    """Folder of the newest export written under ``path``."""
    return current_version(spark, path)


def read_fixture_handoff(spark: SparkSession, path: str, layout: str = "lines") -> DataFrame:
    """Reads a fixtures hand-off with its fixed schema.

    ``layout`` is ``lines`` (JSON Lines, any number of files) or ``array``
    (each file one JSON array, read whole by one task per file and exploded
    in file order).
    """
    if layout == "lines":
        return spark.read.schema(FIXTURE_RECORD).option("mode", "FAILFAST").json(path)
    if layout != "array":
        raise ValueError(f"unknown layout {layout!r}")
    files = spark.read.text(path, wholetext=True)
    records = files.select(F.posexplode(F.from_json("value", T.ArrayType(FIXTURE_RECORD), _STRICT)).alias("_i", "r"))
    return records.select("r.*")


def write_stats_handoff(records: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Writes per-match team lists as JSON Lines: one ``{"<match id>": [...]}``
    object per line, as the newest version under ``path``; returns the
    version folder. ``records`` has ``match_id``, ``position`` and the team
    record fields; a NULL match id is written under the key ``null``."""
    team = F.struct(*[F.col(c) for c in ["call_id", "team_id", "team_name", *schema.METRIC_COLUMNS]])
    per_match = (
        records.groupBy(*(partition_by or []), "match_id")
        .agg(F.array_sort(
            F.collect_list(F.struct(F.col("position"), team.alias("t"))),
            # VARIANT values are not orderable, so sort on the position alone.
            lambda a, b: F.signum(a["position"] - b["position"]).cast("int"),
        ).alias("_teams"))
        .select(
            *(partition_by or []), "match_id",
            F.to_json(F.create_map(
                F.coalesce(F.col("match_id").cast("string"), F.lit("null")),
                F.transform("_teams", lambda x: x["t"]),
            ), {"ignoreNullFields": "false"}).alias("value"),
        )
        .select(*(partition_by or []), "value")
    )
    def write(writer, target):
        writer = writer.option("encoding", "UTF-8")
        (writer.partitionBy(*partition_by) if partition_by else writer).text(target)

    return write_new_version(per_match, path, write)


def read_stats_handoff(spark: SparkSession, path: str, whole_file: bool = False) -> DataFrame:
    """Reads a statistics hand-off: one row per team record.

    ``match_id`` is the key cast to BIGINT, ``position`` the record's index in
    its list; metrics stay VARIANT (see ``touchline.operators.feeds.typed_metrics``).
    With ``whole_file`` each file is one JSON object read whole.
    """
    lines = spark.read.text(path, wholetext=whole_file)
    extra = [c for c in lines.columns if c != "value"]
    entries = lines.select(*extra, F.explode(F.from_json("value", STATS_FILE_DDL, _STRICT)).alias("_key", "_teams"))
    teams = entries.select(*extra, "_key", F.posexplode("_teams").alias("position", "r"))
    return teams.select(
        *extra,
        F.col("_key").try_cast("bigint").alias("match_id"),
        F.col("position").cast("int").alias("position"),
        "r.*",
    )
