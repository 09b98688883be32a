"""Plan properties: no Python UDFs, no cartesian products, filters reach the scan,
and results do not depend on the number of shuffle partitions."""

import pytest

from conftest import as_multiset
from touchline.operators import feeds
from touchline.plans import jobs
from touchline.sources.tables import Tables

PLAN_QUERIES = ["team_stats_mart", "match_details_mart", "match_options", "stats_fetch_plan", "new_teams",
                "new_match_stats", "check_load_constraints", "team_comparison", "ingest_counts"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_no_python_udf_and_no_cartesian_product(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in text


def test_request_filters_reach_the_scan(spark, sf0001):
    df = feeds.round_fixtures(Tables(spark, sf0001).fixture_calls, 900, 2024, "Club Friendlies 40")
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(league_id), IsNotNull(season), IsNotNull(round), EqualTo(league_id,900)" in text


def test_parsing_shuffles_only_to_remove_copies(spark, sf0001):
    t = Tables(spark, sf0001)
    assert plan_text(feeds.fixture_listings(t.fixture_calls)).count("Exchange") == 0
    assert plan_text(feeds.fixture_feed(t.fixture_calls)).count("Exchange hashpartitioning") <= 1


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = as_multiset(jobs.teams_by_possession(spark, sf0001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = as_multiset(jobs.teams_by_possession(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
