"""Near-duplicate vectors by exact cosine similarity.

Vectors are scaled to length 1 and turned so that their leading dimensions carry the most variance.
They are cut into tiles, boxes over the leading dimensions, and large tiles into blocks. Neighbouring
blocks form groups as large as a task can hold, and each pair of groups is compared by itself, so a vector
is sent at most once per group. Within a pair, a vector meets only blocks whose box is near enough for
a link: the products of the leading dimensions come first, and with the lengths of what is left
they bound the cosine; only pairs that can still reach the threshold are worked out in full.

Equal vectors are compared once. A block reports link counts and the edges of a spanning forest, so
a large group of near copies gives as many rows as it has vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.components import connected_components
from gavel.sources.staging import staged

THRESHOLD = 0.95
BLOCK = 2048
GROUP_BYTES = 64 << 20  # of vectors that a task holds at a time
BATCH = 1024
SAMPLE = 20_000
LEADING = 16
SLACK = 1e-4  # covers the rounding of single precision in the bounds


@dataclass
class Tiles:
    """A tree of cuts along the leading dimensions, and the blocks of each tile."""

    axes: np.ndarray
    cuts: list[tuple[int, float, int, int]] = field(default_factory=list)  # dimension, value, below, above; tiles are ~number
    spans: list[tuple[int, int]] = field(default_factory=list)  # first and last tile under each cut
    tiles: int = 0

    def grow(self, points: np.ndarray, size: float, depth: int = 0) -> int:
        """Halve ``points`` along the dimension in which they spread most until a tile has at most ``size``."""
        spread = np.ptp(points[:, :LEADING], axis=0) if len(points) else np.zeros(1)
        dimension = int(spread.argmax())
        value = float(np.median(points[:, dimension])) if len(points) else 0.0
        below = points[:, dimension] < value if len(points) else np.zeros(0, bool)
        if len(points) <= size or not below.any() or depth > 40:
            self.tiles += 1
            return ~(self.tiles - 1)
        at, start = len(self.cuts), self.tiles
        self.cuts.append((dimension, value, 0, 0))
        self.spans.append((0, 0))
        self.cuts[at] = (dimension, value, self.grow(points[below], size, depth + 1), self.grow(points[~below], size, depth + 1))
        self.spans[at] = (start, self.tiles - 1)
        return at

    def within(self, points: np.ndarray, reach: float, first: int = 0, last: float = math.inf) -> Iterator[tuple[int, np.ndarray]]:
        """(tile, positions): the tiles from ``first`` to ``last`` that each point's surroundings of radius ``reach`` touch."""
        todo = [(0 if self.cuts else ~0, np.arange(len(points)), np.zeros((len(points), LEADING)))]
        while todo:
            node, rows, away = todo.pop()
            start, end = self.spans[node] if node >= 0 else (~node, ~node)
            if end < first or start > last:
                continue
            if node < 0:
                yield ~node, rows
                continue
            dimension, value, below, above = self.cuts[node]
            gap = points[rows, dimension] - value
            for child, outside in ((below, np.maximum(gap, 0)), (above, np.maximum(-gap, 0))):
                far = away.copy()
                far[:, dimension] = np.maximum(far[:, dimension], outside)
                near = (far**2).sum(axis=1) <= reach**2 if reach else (outside == 0) & ((child == above) | (gap < 0))
                if near.any():
                    todo.append((child, rows[near], far[near]))


def unit_rows(vectors: list, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors at length 1, padded with zeros to ``width``, and which of them have a direction."""
    rows = np.zeros((len(vectors), width))
    for k, v in enumerate(vectors):
        if v is not None:
            rows[k, :len(v)] = [np.nan if x is None else x for x in v] if None in v else v
    fine = np.isfinite(rows).all(axis=1)
    rows[~fine] = 0
    rows /= np.maximum(np.abs(rows).max(axis=1, keepdims=True, initial=0), 1e-300)
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(length > 0, length, 1), fine & (length[:, 0] > 0)


def _moments(width: int):
    """The summed products of all pairs of dimensions, one packed matrix per task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for b in batches:
            rows, _ = unit_rows(b.column(0).to_pylist(), width)
            total += rows.T @ rows
        at = np.arange(width * width)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(total.ravel())], ["cell", "value"])
    return run


def group_count(total: int, width: int, tasks: int) -> int:
    """Into how many groups to put ``total`` vectors; each is sent at most that many times.

    A group must fit in a task, and the pairs of groups should keep ``tasks`` tasks busy.
    """
    return max(1, -(-total * width * 8 // GROUP_BYTES), min(math.isqrt(2 * tasks), -(-total // BLOCK)))


class Block:
    """The vectors of one block, their link counts and their groups so far."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, rows: np.ndarray):
        self.ids, self.copies, self.rows = ids, copies, rows
        self.head = rows[:, :LEADING].astype(np.float32)
        self.tail = np.linalg.norm(rows[:, LEADING:], axis=1).astype(np.float32)
        self.links = np.zeros(len(ids), np.int64)
        self.group = np.arange(len(ids))

    def meet(self, ids: np.ndarray, copies: np.ndarray, rows: np.ndarray, own: bool, threshold: float) -> tuple[np.ndarray, list]:
        """Links of each visitor with the block, and an edge for each visitor that has any."""
        bound = rows[:, :LEADING].astype(np.float32) @ self.head.T
        bound += np.outer(np.linalg.norm(rows[:, LEADING:], axis=1).astype(np.float32), self.tail)
        visitor, host = np.nonzero(bound >= threshold - SLACK)
        keep = np.empty(len(visitor), bool)
        for i in range(0, len(visitor), 100_000):
            part = slice(i, i + 100_000)
            keep[part] = np.einsum("ij,ij->i", rows[visitor[part]], self.rows[host[part]]) >= threshold
        visitor, host = visitor[keep], host[keep]
        other = ids[visitor] != self.ids[host]
        visitor, host = visitor[other], host[other]
        links = np.bincount(visitor, self.copies[host], len(ids)).astype(np.int64)
        if not own:
            self.links += np.bincount(host, copies[visitor], len(self.ids)).astype(np.int64)
        edges = []
        cuts = np.flatnonzero(np.diff(visitor)) + 1
        for hosts, v in zip(np.split(host, cuts), visitor[np.concatenate([[0], cuts]).astype(int)] if len(visitor) else []):
            groups = np.unique(self.group[hosts])
            if len(groups) > 1:
                self.group[np.isin(self.group, groups)] = groups[0]
            edges.append((int(ids[v]), int(self.ids[groups[0]])))
        return links, edges


@dataclass
class Layout:
    """Where vectors lie: the tiles, each tile's first block (and the end), and each block's group."""

    tiles: Tiles
    first: np.ndarray
    group: np.ndarray
    reach: float

    def own_block(self, ids: np.ndarray, tile: np.ndarray) -> np.ndarray:
        """The block of each vector; the ids spread a tile's vectors over its blocks."""
        return self.first[tile] + (ids * 2654435761 >> 7) % np.maximum(self.first[tile + 1] - self.first[tile], 1)

    def groups_near(self, points: np.ndarray) -> np.ndarray:
        """Whether (point, group) may hold links."""
        near = np.zeros((len(points), self.group[-1] + 1 if len(self.group) else 1), bool)
        for t, at in self.tiles.within(points, self.reach):
            if self.first[t] < self.first[t + 1]:
                near[at, self.group[self.first[t]]:self.group[self.first[t + 1] - 1] + 1] = True
        return near


class Hosts:
    """The blocks of one group, which vectors of the same or of another group visit."""

    def __init__(self, held: dict[int, list], layout: Layout, threshold: float):
        self.blocks = {n: Block(*(np.concatenate(x) for x in zip(*held[n]))) for n in sorted(held)}
        self.layout, self.threshold = layout, threshold
        tiles = np.searchsorted(layout.first, [min(held), max(held)], side="right") - 1
        self.first, self.last = int(tiles[0]), int(tiles[1])

    def welcome(self, ids: np.ndarray, copies: np.ndarray, rows: np.ndarray, before: float = math.inf) -> tuple[np.ndarray, list]:
        """Links of each visitor with the blocks numbered below ``before``, and edges."""
        links, edges = np.zeros(len(ids), np.int64), []
        for t, at in self.layout.tiles.within(rows[:, :LEADING], self.layout.reach, self.first, self.last):
            for n in range(self.layout.first[t], self.layout.first[t + 1]):
                if n in self.blocks and n < before:
                    more, some = self.blocks[n].meet(ids[at], copies[at], rows[at], False, self.threshold)
                    links[at] += more
                    edges += some
        return links, edges

    def meet_each_other(self) -> Iterator[pd.DataFrame]:
        """Compare every block with itself and with the earlier ones."""
        for n, block in self.blocks.items():
            for i in range(0, len(block.ids), BATCH):
                part = slice(i, i + BATCH)
                visitors = block.ids[part], block.copies[part], block.rows[part]
                links, edges = block.meet(*visitors, True, self.threshold)
                more, others = self.welcome(*visitors, before=n)
                block.links[part] += links + more
                yield _report(edges=edges + others)

    def report(self) -> Iterator[pd.DataFrame]:
        """Link counts, and an edge from every vector to the first of its group within the block."""
        for block in self.blocks.values():
            yield _report(block.ids, block.links, [(int(i), int(block.ids[g])) for i, g in zip(block.ids, block.group) if i != block.ids[g]])


def _report(ids: np.ndarray | tuple = (), links: np.ndarray | tuple = (), edges: list | tuple = ()) -> pd.DataFrame:
    """Rows (id, other, links): link counts without another id, then edges without links."""
    a, b = (np.array([e[k] for e in edges], np.int64) for k in (0, 1))
    ids = np.asarray(ids, np.int64)
    return pd.DataFrame({"id": np.concatenate([ids, a]), "other": np.concatenate([ids, b]),
                         "links": np.concatenate([np.asarray(links, np.int64), np.zeros(len(a), np.int64)])})


def _links(layout, threshold: float):
    """Link counts and edges from rows sorted by pair of groups, the hosts' own rows first."""
    def vectors(some: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return some["id"].to_numpy(np.int64), some["copies"].to_numpy(np.int64), np.frombuffer(b"".join(some["row"]), "<f8").reshape(len(some), -1)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair, held, hosts = None, {}, None

        def close() -> Iterator[pd.DataFrame]:
            if held and pair[0] == pair[1]:
                group = Hosts(held, layout.value, threshold)
                yield from group.meet_each_other()
                yield from group.report()
            elif hosts:
                yield from hosts.report()

        for frame in frames:
            for (host, guest, visits), rows in frame.groupby(["host", "guest", "visits"], sort=True):
                if (host, guest) != pair:
                    yield from close()
                    pair, held, hosts = (host, guest), {}, None
                if not visits:
                    for n, some in rows.groupby("block"):
                        held.setdefault(n, []).append(vectors(some))
                elif held:
                    hosts = hosts or Hosts(held, layout.value, threshold)
                    for i in range(0, len(rows), BATCH):
                        ids, *rest = vectors(rows.iloc[i:i + BATCH])
                        links, edges = hosts.welcome(ids, *rest)
                        yield _report(ids[links > 0], links[links > 0], edges)
        yield from close()
    return run


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = THRESHOLD) -> DataFrame:
    """Link all vectors whose cosine, in double precision, is at least ``threshold`` (above 0).

    Returns ``id_col`` (an integer), ``n_links`` (other vectors linked directly), ``component_id``
    (smallest id reachable by links) and ``kept`` (whether that is the vector itself), one row per
    row of ``vectors``. A vector that is NULL or zero, or holds a NULL, infinity or NaN, is linked with
    nothing. Rows with the same id and vector count as one. Vectors shorter than the longest are taken as ending in zeros. Other columns are not read.
    """
    spark = vectors.sparkSession
    every = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    width = every.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(width, LEADING + 1)
    firsts = staged(every.where("vector is not null").groupBy("vector").agg(F.min("id").alias("first"), F.count_distinct(F.struct("id")).alias("copies")), "vectors")

    moments = np.zeros(width * width)
    for cell, value in firsts.select("vector").mapInArrow(_moments(width), "cell int, value double").groupBy("cell").agg(F.sum("value")).collect():
        moments[cell] = value
    axes = np.linalg.eigh(moments.reshape(width, width))[1][:, ::-1]
    total = firsts.count()
    sample = [r[0] for r in firsts.select("vector", "first").orderBy(F.xxhash64("first")).limit(SAMPLE).select("vector").collect()]
    points, fine = unit_rows(sample, width)
    tiles = Tiles(axes)
    tiles.grow((points @ axes)[fine], max(8, BLOCK * len(sample) / max(total, 1)))
    tree = spark.sparkContext.broadcast(tiles)
    reach = float(np.sqrt(2 - 2 * threshold)) + 1e-6

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Turned vectors with their tile."""
        for b in batches:
            rows, fine = unit_rows(b.column(0).to_pylist(), width)
            rows = rows @ tree.value.axes
            tile = np.zeros(len(rows), np.int64)
            for t, at in tree.value.within(rows, 0):
                tile[at] = t
            at = np.flatnonzero(fine)
            yield pa.RecordBatch.from_arrays([b.column(1).take(pa.array(at)), b.column(2).take(pa.array(at)), pa.array(tile[at]),
                                              pa.array([rows[k].tobytes() for k in at], pa.binary())], ["id", "copies", "tile", "row"])

    placed = staged(firsts.select("vector", "first", "copies").mapInArrow(place, "id bigint, copies bigint, tile bigint, row binary"), "tiles")
    sizes = {r["tile"]: r["n"] for r in placed.groupBy("tile").agg(F.count(F.lit(1)).alias("n")).collect()}
    in_tile = np.array([sizes.get(t, 0) for t in range(tiles.tiles)])
    blocks = -(-in_tile // BLOCK)
    groups = group_count(total, width, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ends = np.cumsum(np.repeat(in_tile / np.maximum(blocks, 1), blocks))
    group = np.minimum(ends * groups / max(total + 1, 1), groups - 1).astype(np.int64)
    _, group = np.unique(group, return_inverse=True)
    layout = spark.sparkContext.broadcast(Layout(tiles, np.concatenate([[0], np.cumsum(blocks)]), group, reach))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every vector once for its own group, and once for each pair with another group that may hold links."""
        for b in (whole.slice(i, BATCH) for whole in batches for i in range(0, whole.num_rows, BATCH)):
            points = np.stack([np.frombuffer(r, "<f8")[:LEADING] for r in b.column(3).to_pylist()])
            block = layout.value.own_block(b.column(0).to_numpy(), b.column(2).to_numpy())
            own = layout.value.group[block]
            near = layout.value.groups_near(points)
            near[np.arange(len(own)), own] = True
            who, other = np.nonzero(near)
            for i in range(0, len(who), 5000):
                at, to = who[i:i + 5000], other[i:i + 5000]
                some = pa.array(at)
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(own[at], to)), pa.array(np.maximum(own[at], to)), pa.array(own[at] > to), pa.array(block[at]),
                                                  b.column(0).take(some), b.column(1).take(some), b.column(3).take(some)],
                                                 ["host", "guest", "visits", "block", "id", "copies", "row"])

    tasks = min(groups * (groups + 1) // 2, max(8 * groups, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    found = staged(placed.mapInArrow(visit, "host bigint, guest bigint, visits boolean, block bigint, id bigint, copies bigint, row binary")
                   .repartition(tasks, "host", "guest").sortWithinPartitions("host", "guest", "visits")
                   .mapInPandas(_links(layout, threshold), "id bigint, other bigint, links bigint"), "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    described = (firsts.join(counts, F.col("first") == F.col("id")).drop("id").join(groups, F.col("first") == F.col("id"), "left")
                 .select("vector", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")))
    component = F.coalesce("component_id", "id")
    return (every.join(described, "vector", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept")))
