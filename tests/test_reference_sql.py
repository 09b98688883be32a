"""Each query with reference SQL returns exactly what DuckDB returns for that SQL."""

import duckdb
import pytest

from conftest import as_multiset
from touchline.plans import handoff, jobs
from touchline.plans.reference_sql import reference_sql, reference_sql_names
from touchline.streaming import feeds as stream_feeds


def job_named(name):
    for module in (jobs, handoff, stream_feeds):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)

TABLES = ("fixture_calls", "stat_calls", "teams", "matches", "match_stats")


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf001}/{name}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", reference_sql_names())
def test_query_matches_reference_sql(spark, duck, sf001, name):
    df = job_named(name)(spark, sf001)
    got = as_multiset(df.collect())
    expected = as_multiset(duck.execute(reference_sql(name)).fetchall())
    assert len(got) == len(expected)
    assert got == expected


def test_reference_sql_columns_match(spark, duck, sf001):
    for name in ("team_stats_mart", "match_details_mart", "match_options"):
        df = getattr(jobs, name)(spark, sf001)
        cols = [d[0] for d in duck.execute(reference_sql(name)).description]
        assert df.columns == cols
