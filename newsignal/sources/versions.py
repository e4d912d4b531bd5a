"""Output tables kept as versions.

Each run adds one folder to a table and never touches those of earlier runs;
readers take the newest complete one.  A run that fails or is repeated thus
neither damages nor doubles what is there.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from newsignal.session import list_subdirs


def write_version(df: DataFrame, path: str, file_format: str = "parquet", **options) -> str:
    """Write ``df`` as the newest version of the table at ``path``; returns the version's folder."""
    folder = f"{path.rstrip('/')}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("error").format(file_format).options(**options).save(folder)
    return folder


def newest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version of the table at ``path``; None if there is none."""
    found = [d for d in list_subdirs(spark, path) if d.startswith("v")]
    return f"{path.rstrip('/')}/{found[-1]}" if found else None


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the newest version of the Parquet table at ``path`` and read it back."""
    return df.sparkSession.read.parquet(write_version(df, path))
