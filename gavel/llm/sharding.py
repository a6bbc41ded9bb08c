"""Even shards of a corpus that keep documents with equal texts together.

Documents are put in one order, group by group. The smallest capacity with which that order
fits into the wanted number of shards is found by binary search; each trial fills shard after
shard as far as it goes. The order is then cut at group ends, as near to even as that capacity
allows. The search runs on the running byte totals at group ends. The driver holds a bounded
number of them and asks for finer ones only where a cut may fall.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.exact import equal_texts
from gavel.operators.running import running_totals

ROW_BYTES = 16
MAX_POINTS = 50_000


class GroupEnds:
    """Known group ends: running byte totals, the rows up to them, and where more lie between."""

    def __init__(self, points: list[tuple[int, int, int]]):
        """``points``: (end, row, groups): ``groups`` ends lie after the previous point, this one included."""
        self.points = sorted(points)
        self.ends = [0, *(p[0] for p in self.points)]
        self.rows = [0, *(p[1] for p in self.points)]
        self.open = [False, *(p[2] > 1 for p in self.points)]
        self.unclear: set[int] = set()

    def at_most(self, x: float) -> int:
        """Position of the last known end <= x; notes the gap after it if an unknown end could be nearer."""
        i = bisect_right(self.ends, x) - 1
        if i + 1 < len(self.ends) and self.open[i + 1]:
            self.unclear.add(i + 1)
        return i

    def at_least(self, x: float) -> int:
        """Position of the first known end >= x; notes the gap before it likewise."""
        i = min(bisect_left(self.ends, x), len(self.ends) - 1)
        if self.open[i] and self.ends[i] != x:
            self.unclear.add(i)
        return i

    def fits(self, start: int, shards: int, capacity: int) -> bool:
        """Whether all groups after position ``start`` fit into ``shards`` shards of ``capacity`` bytes."""
        i, last = start, len(self.ends) - 1
        for _ in range(shards):
            if i == last:
                return True
            i = self.at_most(self.ends[i] + capacity)
        return i == last


def smallest_capacity(known: GroupEnds, shards: int) -> int:
    """The smallest number of bytes per shard with which all groups fit, as far as ``known`` tells."""
    total = known.ends[-1]
    low, high = max(0, -(-total // shards) - 1), total  # low never fits, high always does
    while high - low > 1:
        middle = (low + high) // 2
        if known.fits(0, shards, middle):
            high = middle
        else:
            low = middle
    return high


def cut_positions(known: GroupEnds, shards: int, capacity: int) -> list[int]:
    """Positions in ``known`` where each shard but the last ends: near the even share, within ``capacity``."""
    cuts, i, last = [], 0, len(known.ends) - 1
    for left in range(shards, 1, -1):
        if i < last:
            start = known.ends[i]
            aim = start + (known.ends[-1] - start) / left
            full = known.at_most(start + capacity)
            below, above = known.at_most(aim), known.at_least(aim)
            choices = sorted({below, above}, key=lambda c: abs(known.ends[c] - aim))
            i = next((c for c in choices if i < c <= full and known.fits(c, left - 1, capacity)), full)
        cuts.append(i)
    return cuts


def plan_cuts(groups: DataFrame, shards: int, max_points: int = MAX_POINTS) -> list[tuple[int, int]]:
    """(bytes, rows) before each shard after the first, for ``groups`` (end, row) in the order of ``row``."""
    rows = groups.agg(F.max("row")).first()[0]
    if rows is None:
        return [(0, 0)] * (shards - 1)

    def points(gaps: list[tuple[int, int]], step: int) -> list[tuple[int, int, int]]:
        after, upto = (F.array(*(F.lit(gap[k]).cast("bigint") for gap in gaps)) for k in (0, 1))
        gap = F.size(F.filter(upto, lambda row: row < F.col("row"))) + 1
        within = (F.col("row") <= gaps[-1][1]) & (F.col("row") > F.try_element_at(after, gap))
        return [tuple(r) for r in groups.where(within)
                .groupBy(gap.alias("gap"), F.floor(F.col("row") / step).alias("block"))
                .agg(F.max("end").alias("end"), F.max("row").alias("row"), F.count(F.lit(1)).alias("n"))
                .select("end", "row", "n").collect()]

    known = GroupEnds(points([(0, rows)], rows // max_points + 1))
    while True:
        capacity = smallest_capacity(known, shards)
        known.unclear.clear()
        known.fits(0, shards, capacity - 1)
        cuts = cut_positions(known, shards, capacity)
        if not known.unclear:
            return [(known.ends[i], known.rows[i]) for i in cuts]
        gaps = [(known.rows[i - 1], known.rows[i]) for i in sorted(known.unclear)]
        step = sum(b - a for a, b in gaps) // max_points + 1
        replaced = {known.rows[i] for i in known.unclear}
        known = GroupEnds([p for p in known.points if p[1] not in replaced] + points(gaps, step))


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                    row_bytes: int = ROW_BYTES) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal size.

    A document's size is its text's UTF-8 bytes plus ``row_bytes`` (at least 1); a NULL text has
    none. Documents with equal texts share a shard, so a shard is larger than the even share
    only as far as a group of copies makes it so. Returns ``id_col``, ``size``, ``text_crc32``,
    ``shard`` (from 0), ``slot`` (position within the shard, from 0 without gaps). Other columns
    are not read. An empty table gives an empty result; with fewer groups than shards, some
    shards stay empty.
    """
    measures = {"size": (F.octet_length("text") + row_bytes).cast("bigint"), "text_crc32": F.crc32("text")}
    grouped = equal_texts(docs, id_col, F.coalesce(F.col(text_col), F.lit("")), measures)
    placed = running_totals(grouped.select("id", "keep_id", *measures), [], [F.col("keep_id"), F.col("id")],
                            {"start": "size"}, "row")
    groups = placed.groupBy("keep_id").agg(F.max(F.col("start") + F.col("size")).alias("end"), F.max("row").alias("row"))
    cuts = plan_cuts(groups, shards)
    ends = F.array(*(F.lit(end).cast("bigint") for end, _ in cuts))
    before = F.array(F.lit(0).cast("bigint"), *(F.lit(row).cast("bigint") for _, row in cuts))
    shard = F.size(F.filter(ends, lambda end: end <= F.col("start"))) if cuts else F.lit(0)
    return (placed.withColumn("shard", shard.cast("int"))
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                    (F.col("row") - 1 - F.element_at(before, F.col("shard") + 1)).alias("slot")))
