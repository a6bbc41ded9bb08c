"""Intermediate results written to the session's shared checkpoint folder and read back.

A stored result cuts the lineage: later stages reread it instead of computing it again,
also when executors are lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from gavel.session import checkpoint_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` as rows stored in a new folder under the session's checkpoint folder."""
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
