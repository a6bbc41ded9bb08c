"""Heavy hitters in one bounded-memory pass (Misra-Gries frequent items, merged across tasks).

Each task keeps at most ``k`` counters: counts of the current Arrow batch are added
to them, and when more than ``k`` remain the (k+1)-th largest count is subtracted
from all and non-positive counters are dropped. The tasks' counters are then added up
per item by an ordinary aggregation, so no task receives all of them. Every estimate is at most the true count and at least the true count
minus ``N / (k + 1)``, where ``N`` is the number of counted rows.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.sources.staging import staged

# Ship this module's task functions by value, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMMARY_SCHEMA = T.StructType([T.StructField("item", T.StringType()), T.StructField("n", T.LongType()),
                               T.StructField("rows", T.LongType())])


def _prune(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def _task_summary(key: str, k: int):
    def run(batches):
        counts = pd.Series(dtype="int64")
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            vc = pdf[key].dropna().value_counts()
            counts = _prune(counts.add(vc, fill_value=0).astype("int64"), k)
        yield pd.DataFrame({"item": list(counts.index) + [None],
                            "n": list(counts.values) + [0], "rows": [0] * len(counts) + [rows]})
    return run


def frequent_items(df: DataFrame, key: str, min_share: float = 0.01, k: int = 1000,
                   out_count: str = "estimate") -> DataFrame:
    """Values of string column ``key`` holding at least ``min_share`` of all rows, with lower-bound counts.

    NULLs are not counted as an item but count towards the row total. Every value at
    or above ``min_share`` is returned; a returned value holds at least
    ``min_share - 1/(k+1)`` of the rows.
    """
    summaries = staged(df.select(key).mapInPandas(_task_summary(key, k), SUMMARY_SCHEMA), "frequent-items")
    total = summaries.agg(F.sum("rows")).first()[0] or 0
    return (summaries.where(F.col("item").isNotNull()).groupBy(F.col("item").alias(key)).agg(F.sum("n").alias(out_count))
            .where(F.col(out_count) >= (min_share - 1 / (k + 1)) * total))
