"""touchline: football match data on Spark.

Landed API calls (fixtures and per-match statistics, raw JSON bodies) are
parsed into typed rows, loaded incrementally into three stored tables
(teams, matches, match_stats) without duplicates, checked, and turned into
three marts (match results, match details, team statistics) and the report
queries that read them. Everything is a DataFrame operator; only the modules
under ``sources`` and the jobs under ``plans`` and ``streaming`` touch storage.
"""

__version__ = "0.1.0"
