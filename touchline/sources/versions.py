"""Replace a table or file set without deleting anything.

Each write lands in a new ``version=<stamp>`` folder under the base path and
is then recorded in the base's ``_versions`` log (Spark's readers skip names
starting with an underscore). Readers take the newest recorded version, so
a rebuild replaces the previous one for every reader, and a rebuild that
stops half-way is never seen. Old versions stay until an operator prunes
them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from touchline.session import join_path


def write_new_version(df: DataFrame, base: str, write: Callable[[DataFrameWriter, str], None]) -> str:
    """Writes ``df`` as the newest version under ``base``; returns its folder.

    ``write`` receives the writer and the version folder, and picks the format.
    """
    version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    path = join_path(base, f"version={version}")
    write(df.write.mode("errorifexists"), path)
    df.sparkSession.createDataFrame([(version,)], "version string") \
        .write.mode("append").parquet(join_path(base, "_versions"))
    return path


def current_version(spark: SparkSession, base: str) -> str:
    """Folder of the newest recorded version under ``base``."""
    newest = spark.read.schema("version string").parquet(join_path(base, "_versions")) \
        .agg(F.max("version")).collect()[0][0]
    if newest is None:
        raise FileNotFoundError(f"no version written under {base}")
    return join_path(base, f"version={newest}")
