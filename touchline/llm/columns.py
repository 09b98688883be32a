"""Names for columns that operators add to a caller's table for a while."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_name(table: DataFrame, name: str) -> str:
    """``name``, preceded by as many underscores as it takes to be no column of ``table``."""
    taken = {c.lower() for c in table.columns}
    while name in taken:
        name = f"_{name}"
    return name
