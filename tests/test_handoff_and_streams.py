"""Hand-off files round-trip exactly; streams survive stops and restarts.

Names and bodies here are made up for the tests.
"""

import json
import os

import pytest
from conftest import as_multiset
from touchline import schema
from touchline.operators import feeds
from touchline.plans import handoff
from touchline.session import new_work_dir
from touchline.sources import handoff as files
from touchline.streaming import feeds as streams

def local(path: str) -> str:
    """A work folder as a plain local path (the session names it with a file: URI)."""
    return path.removeprefix("file:")


LISTING = {"fixture": {"id": 7, "date": "2024-08-17T15:00:00+02:00", "status": {"short": "FT"}},
           "league": {"round": "Runda 1 ", "season": 2024},
           "teams": {"home": {"id": 1, "name": "Łódź Ostróda "}, "away": {"id": 2, "name": None}},
           "goals": {"home": None, "away": 0}}


def calls(spark, rows):
    return spark.createDataFrame([(c, 900, 2024, None, None, None, 200, b) for c, b in rows], schema.FIXTURE_CALLS)


def test_fixture_handoff_round_trip_keeps_nulls_and_unicode(spark):
    fc = calls(spark, [(1, json.dumps({"response": [LISTING, LISTING, {}]})), (3, json.dumps({"response": []}))])
    path = files.write_fixture_handoff(handoff.fixture_records(fc), new_work_dir(spark, "test-handoff"))
    text = "".join(open(os.path.join(local(path), f), encoding="utf-8").read() for f in sorted(os.listdir(local(path)))
                   if f.endswith(".json"))
    assert "Łódź Ostróda " in text and '"away_team":null' in text
    back = files.read_fixture_handoff(spark, path)
    assert as_multiset(back.collect()) == as_multiset(handoff.fixture_records(fc).collect())
    assert back.count() == 3


def test_fixture_handoff_reads_a_json_array_file(spark):
    path = new_work_dir(spark, "test-array")
    os.makedirs(local(path))
    records = [{"call_id": 1, "position": 0, "fixture_id": 7, "date": "d", "status": "FT", "round": "r",
                "season": 2024, "home_team": "Ø", "home_team_id": 1, "away_team": None, "away_team_id": 2,
                "home_goals": 1, "away_goals": 0}, {"call_id": 1, "position": 1}]
    with open(os.path.join(local(path), "fixtures.json"), "w", encoding="utf-8") as out:
        json.dump(records, out, ensure_ascii=False)
    rows = sorted(files.read_fixture_handoff(spark, path, layout="array").collect(), key=lambda r: r.position)
    assert rows[0].home_team == "Ø" and rows[1].fixture_id is None and rows[1].status is None


def test_stats_handoff_round_trip(spark):
    body = json.dumps({"response": [
        {"team": {"id": 1, "name": "Alder"}, "statistics": [{"type": "Ball Possession", "value": "57.5%"},
                                                             {"type": "Fouls", "value": "3.0"}]},
        {"team": {"id": 2, "name": "Birch"}, "statistics": [{"type": "Ball Possession", "value": "42.5%"}]}]})
    sc = spark.createDataFrame([(2, 10, None, None, 200, body), (4, None, None, None, 200, body)], schema.STAT_CALLS)
    path = files.write_stats_handoff(handoff.latest_stats_records(sc), new_work_dir(spark, "test-stats-handoff"))
    back = handoff.typed_stats(files.read_stats_handoff(spark, path), handoff.STATS_READ_COLUMNS)
    rows = {(r.match_id, r.position): r for r in back.collect()}
    assert set(rows) == {(10, 0), (10, 1), (None, 0), (None, 1)}
    assert float(rows[(10, 0)].possession) == 57.5 and rows[(10, 0)].fouls is None
    assert rows[(10, 0)].unconvertible == ["fouls"]
    direct = {(r.match_id, r.position): r for r in feeds.stats_feed(sc).collect()}
    assert rows[(10, 1)].possession == direct[(10, 1)].possession


def test_fixture_stream_restarts_without_loss_or_duplicates(spark):
    source = new_work_dir(spark, "test-stream-source")
    work = new_work_dir(spark, "test-stream-work")
    folder = os.path.join(source, "fixture_calls.parquet")
    body = lambda fid: json.dumps({"response": [{**LISTING, "fixture": {**LISTING["fixture"], "id": fid}}]})
    all_rows = [(1, body(1)), (3, body(3)), (5, body(5)), (3, body(3))]
    # First run sees two files, then the job stops; a later file repeats call 3.
    calls(spark, all_rows[:1]).write.mode("append").parquet(folder)
    calls(spark, all_rows[1:2]).write.mode("append").parquet(folder)
    first = streams.fixture_feed_stream(spark, source, work)
    assert sorted(r.call_id for r in first.collect()) == [1, 3]
    calls(spark, all_rows[2:]).write.mode("append").parquet(folder)
    final = streams.fixture_feed_stream(spark, source, work)
    expected = feeds.fixture_feed(calls(spark, all_rows)).select(*feeds.FIXTURE_COLUMNS)
    assert as_multiset(final.collect()) == as_multiset(expected.collect())


def test_a_new_export_replaces_the_previous_one_for_readers(spark):
    base = new_work_dir(spark, "test-versions")
    first = calls(spark, [(1, json.dumps({"response": [LISTING]}))])
    second = calls(spark, [(3, json.dumps({"response": [LISTING, LISTING]}))])
    files.write_fixture_handoff(handoff.fixture_records(first), base)
    files.write_fixture_handoff(handoff.fixture_records(second), base)
    current = files.read_fixture_handoff(spark, files.current_handoff(spark, base)).collect()
    assert sorted((r.call_id, r.position) for r in current) == [(3, 0), (3, 1)]


@pytest.mark.parametrize("name", ["fixture_calls", "stat_calls"])
def test_a_half_written_batch_is_replayed_whole(spark, name):
    parse = streams._parse_fixtures if name == "fixture_calls" else streams._parse_stats
    body = json.dumps({"response": [{**LISTING, "team": {"id": i}, "statistics": []} for i in range(4)]})
    batch = calls(spark, [(1, body)]) if name == "fixture_calls" else \
        spark.createDataFrame([(1, 10, None, None, 200, body)], schema.STAT_CALLS)
    output = new_work_dir(spark, "test-half-batch")
    parse(batch).limit(2).write.parquet(os.path.join(output, "attempt=0-stopped"))
    for _ in range(2):  # the second time as after a stop between the log and the checkpoint
        streams.append_new_calls(batch, 0, output, parse)
        assert as_multiset(streams.recorded_rows(spark, output).collect()) == as_multiset(parse(batch).collect())


@pytest.mark.parametrize("layout", ["lines", "array"])
def test_a_cut_handoff_file_raises(spark, layout):
    path = new_work_dir(spark, "test-cut")
    text = '{"call_id": 1, "fixture_id": 5}\n{"call_id": 2, "fix' if layout == "lines" else '[{"call_id": 1}, {"call_'
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)
    with pytest.raises(Exception, match="(?i)malformed"):
        files.read_fixture_handoff(spark, path, layout).collect()
    with pytest.raises(Exception, match="(?i)malformed"):
        files.read_stats_handoff(spark, path, whole_file=True).collect()
