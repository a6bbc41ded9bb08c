"""Physical layout of stored tables; rows are never changed.

* :func:`compact` merges parts made of small files into files of a target size and leaves the others.
* :func:`recluster` makes the files cover ranges of a column that do not overlap, so readers skip
  files by their statistics (which is what a Z-order on one column amounts to). Only parts whose
  range overlaps another's are written anew.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.sources.warehouse import BASE, PART, Warehouse, batch_of

TARGET_FILE_BYTES = 256 * 1024 * 1024
SORTED_FILE_BYTES = 32 * 1024 * 1024  # a task sorts the rows of one file, which take some ten times the room in memory
RANGES = 1000  # parts of a clustered table; each holds one file or a few with neighbouring ranges


def compact(wh: Warehouse, name: str, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Merge the parts whose files are under half the target size on average; returns the table.

    The last batch of each stream stays apart, as a load that stopped may still need to read it.
    """
    last = wh.loaded(name)
    small = {p: size for p, size in wh.part_sizes(name).items() if size[1] < size[0] * target_file_bytes / 2
             and ((batch := batch_of(p))[0] == BASE or batch[1] < last[batch[0]])}
    if sum(files for files, _ in small.values()) < 2:
        return wh.read(name)
    files = math.ceil(sum(size for _, size in small.values()) / target_file_bytes)
    return wh.replace_parts(name, list(small), wh.read(name, F.col(PART).isin(list(small))).coalesce(files))


def overlapping(ranges: list[tuple]) -> list[list[str]]:
    """Groups of names whose ranges overlap, from (name, smallest, largest, whether to take it in any case)."""
    groups: list[list[str]] = []
    taken, last = [], None
    for name, low, high, take in sorted(ranges, key=lambda r: r[1:3]):
        if last is None or low > last:
            groups.append([])
            taken.append(False)
            last = high
        groups[-1].append(name)
        taken[-1] |= take
        last = max(last, high)
    return [g for g, t in zip(groups, taken) if t or len(g) > 1]


def clustered(df: DataFrame, column: str, files: int) -> DataFrame:
    """``df`` in ranges of ``column``, numbered in ``_range``; NULLs have the number -1 for themselves."""
    c = F.col(column)
    number = F.floor(F.spark_partition_id() * min(files, RANGES) / files).cast("int")
    values = df.where(c.isNotNull()).repartitionByRange(files, c).withColumn("_range", number).sortWithinPartitions("_range", c)
    return values.unionByName(df.where(c.isNull()).hint("rebalance").withColumn("_range", F.lit(-1)))


def recluster(wh: Warehouse, name: str, column: str, target_file_bytes: int = SORTED_FILE_BYTES) -> DataFrame:
    """Make the table's files cover disjoint ranges of ``column``, NULLs in files of their own; returns the table."""
    c = F.col(column)
    files = defaultdict(list)
    for r in wh.read_with_parts(name).groupBy(PART, "_metadata.file_path").agg(F.min(c).alias("low"), F.max(c).alias("high"), F.count_if(c.isNull()).alias("nulls")).collect():
        if r.low is not None:
            files[r[PART]].append((r.file_path, r.low, r.high, r.nulls > 0))
    parts = [(p, min(f[1] for f in own), max(f[2] for f in own), bool(overlapping(own))) for p, own in files.items()]
    sizes = wh.part_sizes(name)
    for group in overlapping(parts):
        number = max(1, math.ceil(sum(sizes[p][1] for p in group) / target_file_bytes))
        wh.replace_parts(name, group, clustered(wh.read(name, F.col(PART).isin(group)), column, number), "_range")
    return wh.read(name)
