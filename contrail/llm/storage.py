"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from contrail.session import checkpoint_dir


def written(rows: DataFrame, name: str) -> DataFrame:
    """The rows written as Parquet and read back, so that later steps neither repeat nor change them.

    A lost executor costs no more than its running tasks. Parquet keeps only the columns that a
    later step reads in memory and takes less room than a checkpoint.
    """
    path = f"{checkpoint_dir(rows.sparkSession)}/{name}-{uuid.uuid4().hex}"
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
