"""Near-duplicate documents by MinHash.

Each document is the set of its five-word shingles. One hash of every shingle fills a whole
signature: the hash space is divided into bins, and the smallest hash of each bin is kept. An
empty bin copies the first filled bin in an order of its own (optimal densification). Runs of bins
form bands; documents that agree on a band share a bucket. In a bucket, everyone is compared
with its smallest document only, so a group of thousands of copies gives thousands of pairs, not
millions. Documents that this leaves apart from others in their bucket are then compared
with those, unless their sizes, their similarities to the common document or their bitmaps rule
a link out. A bitmap has one bit for each part of the hash space, set where a set has an odd number
of shingles; two sets differ in at least as many shingles as their bitmaps do in bits, so this loses
no link. Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.components import connected_components
from gavel.llm.hashing import ASCII_SPACE, FACTOR, Prefixes, mix, text_chunks
from gavel.operators.running import running_totals
from gavel.sources.staging import staged

WORDS = 5
PERCENT = 75
BANDS, ROWS = 48, 6
BINS = BANDS * ROWS
BITMAP_WORDS = 16
LOWER = np.arange(256, dtype=np.uint8) + 32 * np.isin(np.arange(256), np.arange(65, 91)).astype(np.uint8)
#: For each bin, the order in which it looks for a filled one.
DETOURS = np.argsort(np.random.default_rng(11).random((BINS, BINS)), axis=1)
BAND_FACTORS = np.random.default_rng(13).integers(1, 1 << 63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: list[bytes], words: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's word shingles; one for a shorter text, none without words."""
    sizes = np.array([len(t) + 1 for t in texts])
    data = LOWER[np.frombuffer(b" ".join(texts) + b" ", np.uint8)]
    inside = ~ASCII_SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    starts, ends = edges[::2], edges[1::2]
    hashes = Prefixes(data).between(starts, ends)
    bounds = np.concatenate([[0], np.searchsorted(starts, np.cumsum(sizes))])
    runs = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        runs[:len(hashes) - k] = runs[:len(hashes) - k] * FACTOR + hashes[k:]
    runs = mix(runs)
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= words:
            yield np.unique(runs[a:b - words + 1])
        elif b > a:
            one = np.uint64(b - a)
            for h in hashes[a:b]:
                one = np.uint64((int(one) * int(FACTOR) + int(h)) & 0xFFFFFFFFFFFFFFFF)
            yield mix(np.array([one]))
        else:
            yield np.empty(0, np.uint64)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band of the signature of a sorted, non-empty shingle set."""
    bins = ((shingles >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    filled, first = np.unique(bins.astype(np.int64), return_index=True)
    signature = np.zeros(BINS, np.uint64)
    signature[filled] = shingles[first]
    full = np.zeros(BINS, bool)
    full[filled] = True
    empty = np.flatnonzero(~full)
    if len(empty):
        order = DETOURS[empty]
        signature[empty] = signature[order[np.arange(len(empty)), full[order].argmax(axis=1)]]
    return mix((signature.reshape(BANDS, ROWS) * BAND_FACTORS).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    flat = np.concatenate(arrays) if arrays else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)),
                                    pa.array(flat.view(np.int64)))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in text_chunks(batches):
        sets = list(shingle_sets(texts))
        marks = [(len(s), int(s.sum(dtype=np.uint64)) >> 1, int(mix(s).sum(dtype=np.uint64)) >> 1) for s in sets]
        n, one, two = (pa.array(c, pa.int64()) for c in zip(*marks))
        bands = _lists([band_keys(s) if len(s) else s for s in sets])
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), n, one, two, bands], ["id", "n", "one", "two", "bands"])


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """For each part of the hash space, whether it holds an odd number of the shingles: packed into 64-bit words."""
    size = 64 * BITMAP_WORDS
    counts = np.bincount((shingles % np.uint64(size)).astype(np.int64), minlength=size)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.uint64)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in text_chunks(batches):
        sets = list(shingle_sets(texts))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), _lists(sets), _lists([bitmap(s) for s in sets])],
                                         ["id", "shingles", "bitmap"])


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the sizes of the union and intersection of their full sets."""
    left, right = (sets.select(F.col("id").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", shared.alias("shared"), (F.size("set_a") + F.size("set_b") - shared).alias("all")))


def _ids_repeat(docs: DataFrame, id_col: str) -> bool:
    return not docs.groupBy(F.col(id_col).alias("id")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").isEmpty()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that are linked by a shingle similarity of at least 0.75.

    Words are what stands between ASCII white space, with A-Z in lower case; a text of fewer than
    five words is one shingle. Returns ``id_col`` (an integer), ``n_shingles``, ``component_id``
    (smallest id of the group) and ``kept`` (whether that is the document itself), one row per row
    of ``docs``. A text that is NULL or has no words has an empty set and is linked with nothing.
    A row with a NULL id is left out. Rows that share an id are told apart by their texts, and one
    row of a group is kept. Other columns are not read.

    A pair exactly at the limit shares none of the bands, and so is missed, once in about 10,000 times.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    if _ids_repeat(texts, "id"):
        numbered = staged(running_totals(texts, [], [F.col("id"), F.xxhash64("text")], {}, "row"), "numbered")
        ids = numbered.select(F.col("row").alias("component_id"), F.col("id").alias("component"))
        return (near_duplicates(numbered, "row", "text").join(numbered.select("row", "id"), "row").join(ids, "component_id")
                .select(F.col("id").alias(id_col), "n_shingles", F.col("component").alias("component_id"), "kept"))
    sketches = staged(texts.mapInArrow(_sketch, "id bigint, n bigint, one bigint, two bigint, bands array<bigint>"), "sketches")

    # Equal sets are one document from here on, the smallest of them.
    mark = ["n", "one", "two"]
    same = sketches.where("n > 0").groupBy(*mark).agg(F.min("id").alias("first"))
    members = staged(sketches.select("id", *mark).join(same, mark, "left")
                     .select("id", "n", F.coalesce("first", "id").alias("first")), "members")
    firsts = members.where("id = first and n > 0").select("id").distinct()
    keys = staged(sketches.join(firsts, "id", "left_semi").select("id", "n", F.explode("bands").alias("band")), "bands")
    shared = keys.groupBy("band").agg(F.min("id").alias("centre"), F.max("id").alias("other")).where("centre < other")
    buckets = staged(keys.join(shared.select("band", "centre"), "band"), "buckets")

    sets = staged(texts.join(buckets.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
                  .select("id", "text").mapInArrow(_sets, "id bigint, shingles array<bigint>, bitmap array<bigint>"), "shingles")
    star = staged(_compare(buckets.where("id > centre").select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct(), sets), "stars")
    linked = F.col("shared") * 100 >= F.col("all") * PERCENT
    found = connected_components(star.where(linked).select("a", "b"))

    # Buckets whose documents are not all in one group: compare across groups.
    distance = 1 - F.col("shared") / F.col("all")
    placed = (buckets.join(found, "id", "left").withColumn("group", F.coalesce("component", "id"))
              .join(star.select(F.col("a").alias("centre"), F.col("b").alias("id"), distance.alias("away")), ["centre", "id"], "left")
              .select("band", "id", "n", "centre", "group", F.coalesce("away", F.lit(0.0)).alias("away")))
    split = placed.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("band")
    placed = staged(placed.join(split, "band").join(sets.select("id", "bitmap"), "id"), "split-buckets")
    middle = placed.where("id = centre").select("band", F.col("group").alias("middle"))
    apart = placed.join(middle, "band").where("group <> middle").alias("x")
    y = placed.where("id <> centre").alias("y")
    limit = 1 - PERCENT / 100 + 1e-9
    differing = sum(F.bit_count(F.col("x.bitmap")[k].bitwiseXOR(F.col("y.bitmap")[k])) for k in range(BITMAP_WORDS))
    pairs = (apart.join(y, F.col("x.band") == F.col("y.band"))
             .where((F.col("x.group") != F.col("y.group")) & (F.abs(F.col("x.away") - F.col("y.away")) <= limit)
                    & (F.least("x.n", "y.n") * 100 >= F.greatest("x.n", "y.n") * PERCENT)
                    & (differing * (100 + PERCENT) <= (F.col("x.n") + F.col("y.n")) * (100 - PERCENT)))
             .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())
    more = staged(_compare(pairs, sets).where(linked), "late-links")
    groups = connected_components(star.where(linked).select("a", "b").unionByName(more.select("a", "b")))
    component = F.coalesce("component", "first")
    return (members.join(groups.withColumnRenamed("id", "first"), "first", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"), (F.col("id") == component).alias("kept")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    If ids are missing or repeated, the rows are numbered by id and text, NULL ids last, and told apart by that.
    """
    ids = docs.groupBy(F.col(id_col).alias("id")).agg(F.count(F.lit(1)).alias("n"))
    if not ids.where("id is null or n > 1").isEmpty():
        order = [F.col(id_col).asc_nulls_last(), F.xxhash64(text_col)]
        numbered = staged(running_totals(docs, [], order, {}, "__row"), "numbered")
        return drop_near_duplicates(numbered, "__row", text_col).drop("__row")
    dropped = near_duplicates(docs, id_col, text_col).where("not kept").select(id_col).distinct()
    return docs.join(dropped, id_col, "left_anti")
