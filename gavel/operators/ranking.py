"""Top-k with ties.

Spark keeps only the rows ranked ``k`` or better of each task before it ranks the rest together,
so the last task sees a few rows per task and the input is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, metric: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows of ``df`` whose rank by descending ``metric`` is ``k`` or better; ties at the cut are kept.

    Rank is 1 plus the number of rows with a strictly larger metric. Rows with a NULL
    metric are not ranked.
    """
    ranked = df.filter(F.col(metric).isNotNull()).withColumn(rank_col, F.rank().over(Window.orderBy(F.desc(metric))))
    return ranked.filter(F.col(rank_col) <= k)
