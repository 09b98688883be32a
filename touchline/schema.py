"""Fixed schemas of the landed calls, the stored tables and the API bodies.

Every read in the library uses one of these schemas; nothing is inferred,
so a malformed file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

FIXTURE_CALLS = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("league_id", T.IntegerType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("round", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

STAT_CALLS = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("match_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

TEAMS = T.StructType(
    [
        T.StructField("team_id", T.LongType()),
        T.StructField("team_name", T.StringType()),
    ]
)

MATCHES = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("kickoff", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("round", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("home_team_id", T.LongType()),
        T.StructField("away_team_id", T.LongType()),
        T.StructField("home_goals", T.IntegerType()),
        T.StructField("away_goals", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# The twelve statistics the project keeps: API label, column name and type,
# in column order.
PERCENT = T.DecimalType(5, 2)
STAT_METRICS: list[tuple[str, str, T.DataType]] = [
    ("Ball Possession", "possession", PERCENT),
    ("Total Shots", "shots_total", T.IntegerType()),
    ("Shots on Goal", "shots_on_target", T.IntegerType()),
    ("Shots off Goal", "shots_off_target", T.IntegerType()),
    ("Blocked Shots", "shots_blocked", T.IntegerType()),
    ("Corner Kicks", "corners", T.IntegerType()),
    ("Fouls", "fouls", T.IntegerType()),
    ("Yellow Cards", "yellow_cards", T.IntegerType()),
    ("Red Cards", "red_cards", T.IntegerType()),
    ("Total passes", "passes_total", T.IntegerType()),
    ("Passes accurate", "passes_accurate", T.IntegerType()),
    ("Passes %", "pass_accuracy", PERCENT),
]
METRIC_COLUMNS = [name for _, name, _ in STAT_METRICS]

MATCH_STATS = T.StructType(
    [
        T.StructField("match_id", T.LongType()),
        T.StructField("team_id", T.LongType()),
    ]
    + [T.StructField(name, dtype) for _, name, dtype in STAT_METRICS]
)

# Only the members of a fixtures body that the project reads.
FIXTURES_BODY = (
    "response ARRAY<STRUCT<"
    "fixture: STRUCT<id: BIGINT, date: STRING, status: STRUCT<short: STRING>>, "
    "league: STRUCT<round: STRING, season: INT>, "
    "teams: STRUCT<home: STRUCT<id: BIGINT, name: STRING>, away: STRUCT<id: BIGINT, name: STRING>>, "
    "goals: STRUCT<home: INT, away: INT>>>"
)

# A statistic value is a JSON number, text such as "58%" or null; VARIANT keeps
# which of these it was, which decides how it converts.
STATS_BODY = (
    "response ARRAY<STRUCT<"
    "team: STRUCT<id: BIGINT, name: STRING>, "
    "statistics: ARRAY<STRUCT<type: STRING, value: VARIANT>>>>"
)
# The same with every value as text.
STATS_TEXT_BODY = STATS_BODY.replace("VARIANT", "STRING")

# Column lengths of the stored tables' text columns.
TEAM_NAME_MAX = 150
STATUS_MAX = 10
ROUND_MAX = 50

FINISHED = "FT"
DRAW_LABEL = "Match nul"

# Error codes of failed calls: quota exceeded, and attempts exhausted (no
# usable response).
QUOTA_EXCEEDED = "quota_depasse"
ATTEMPTS_EXHAUSTED = "max_tentatives_atteint"

FIXTURES_ENDPOINT = "fixtures"
STATS_ENDPOINT = "fixtures/statistics"
