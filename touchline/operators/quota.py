"""How the daily allowance of API requests was used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline import schema
from touchline.operators import feeds


def call_results(fixture_calls: DataFrame, stat_calls: DataFrame) -> DataFrame:
    """One narrow row per distinct call: when, for which match, its outcome, and whether it answered.

    ``answered`` is NULL for fixtures calls; for statistics calls it tells
    whether an ok response held any team.
    """
    columns = ["call_id", "requested_at", "ok", "error_code"]
    fixtures = feeds.classify_calls(fixture_calls.select("call_id", "requested_at", "http_status", "body"))
    stats = feeds.classify_stat_calls(stat_calls.select("call_id", "match_id", "requested_at", "http_status", "body"))
    answered = F.col("ok") & (F.coalesce(F.size("response"), F.lit(0)) > 0)
    return stats.select(*columns, "match_id", answered.alias("answered")) \
        .unionByName(fixtures.select(*columns), allowMissingColumns=True).dropDuplicates(["call_id"])


def quota_usage(calls: DataFrame, daily_quota: int = 100) -> DataFrame:
    """Per date of request: calls, those over the quota, refused, failed, and those that brought nothing new.

    ``calls`` are :func:`call_results`. A statistics request is a repeat if an
    earlier call had already answered for its match.
    """
    calls = calls.withColumn("quota_date", F.col("requested_at").cast("date"))
    refused = F.coalesce(F.col("error_code") == schema.QUOTA_EXCEEDED, F.lit(False))
    first_refusals = calls.where(refused).groupBy("quota_date").agg(F.min("requested_at").alias("refused_at"))
    first_answers = calls.where(F.col("answered") & F.col("match_id").isNotNull()).groupBy("match_id") \
        .agg(F.min(F.struct("requested_at", "call_id")).alias("answered_at"))
    return (
        calls.join(first_refusals, "quota_date", "left").join(first_answers, "match_id", "left")
        .groupBy("quota_date").agg(
            F.count(F.lit(1)).alias("requests"),
            F.greatest(F.count(F.lit(1)) - F.lit(daily_quota), F.lit(0)).cast("bigint").alias("over_quota"),
            F.count_if(refused).alias("refused"),
            F.count_if(F.col("requested_at") > F.col("refused_at")).alias("after_refusal"),
            F.count_if(~F.col("ok") & ~refused).alias("failed"),
            F.count_if(F.col("ok") & ~F.col("answered")).alias("empty_answers"),
            F.count_if(F.struct("requested_at", "call_id") > F.col("answered_at")).alias("repeat_requests"),
        )
    )
