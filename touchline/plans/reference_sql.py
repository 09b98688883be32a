"""Reference SQL of the queries, for DuckDB over the five tables as views.

Each query's SQL lies in ``sql/<query>.sql`` beside this module and states
what the query returns in plain SQL, with no Spark involved; tests compare
each Spark job with it. Queries over a mart read it as a common table
expression built from the mart's own SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

# Mart name -> the query whose SQL builds it.
_MART_QUERIES = {
    "match_results": "match_results_mart",
    "match_details": "match_details_mart",
    "team_stats": "team_stats_mart",
}
# Shared row sources that are not queries of their own: name -> file stem.
_SOURCES = {"fixture_feed": "fixture_feed.cte", "stats_feed": "stats_feed.cte"}
# Queries that read a shared row source, and which.
_READS_SOURCES = {
    name: ["fixture_feed"]
    for name in ("fixture_feed_ingest", "fixture_feed_stream", "round_fixtures", "fixture_handoff_export",
                 "fixture_handoff_read", "new_teams", "new_matches", "stats_fetch_plan", "ingest_counts",
                 "league_table", "match_store_refresh")
}
_READS_SOURCES.update({name: ["stats_feed"] for name in (
    "stats_feed_ingest", "stats_feed_stream", "new_match_stats", "stats_handoff_read", "stats_handoff_export")})
_READS_SOURCES.update({name: ["fixture_feed", "stats_feed"] for name in ("check_foreign_keys", "check_load_constraints")})
# Queries that read marts, and which.
_READS_MARTS = {
    "teams_by_possession": ["team_stats"],
    "team_ranking": ["team_stats"],
    "stats_coverage": ["team_stats"],
    "team_options": ["team_stats"],
    "team_comparison": ["team_stats"],
    "match_options": ["match_details"],
    "latest_match": ["match_details"],
    "match_lookup": ["match_details"],
    "match_comparison": ["match_details"],
    "match_summary": ["match_details"],
    "dashboard_charts": ["match_details", "team_stats"],
    "mart_checks": ["match_results", "match_details", "team_stats"],
}


def _text(name: str) -> str:
    lines = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8").splitlines()
    return "\n".join(line for line in lines if not line.lstrip().startswith("--")).strip()


def reference_sql(name: str) -> str:
    """The self-contained DuckDB SQL of one query."""
    body = _text(name)
    parts = [f"{src} AS ({_text(_SOURCES[src])})" for src in _READS_SOURCES.get(name, [])]
    parts += [f"{mart} AS ({_text(_MART_QUERIES[mart])})" for mart in _READS_MARTS.get(name, [])]
    if not parts:
        return body
    ctes = ",\n".join(parts)
    if body.upper().startswith("WITH"):
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in _SOURCES.values())
