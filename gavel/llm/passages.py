"""Removal of passages that an earlier document already has, by sorted suffixes.

Every string of 50 bytes is judged by an anchor inside it: the run of ``ANCHOR`` bytes with the
smallest hash. Neighbouring strings mostly share their anchor, so they travel together as one short
run of text, and equal strings always have equal anchors. Anchors that only one text has need no
further work. The runs of the others are dealt to key ranges by the bytes at their anchor, with
splitters from a sample. Each range sorts the 50-byte beginnings of its suffixes by multikey
quicksort, eight bytes at a time, which puts equal ones side by side. A key that is too common for
one range is spread over several; what is new in each of them is then compared across the borders,
first by whole runs and then, for one of equal runs, by strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.hashing import CHUNK_BYTES, Prefixes, text_chunks
from gavel.sources.staging import staged

LENGTH = 50
ANCHOR = 20
SPAN = LENGTH - ANCHOR + 1  # the most strings that can share an anchor
PLACE_BITS = 28
SAMPLE = 2000  # documents that give the splitters
RUN_BYTES = 80  # of a run and its place, on average
RANGE_BYTES = 1 << 23  # of runs in a range, which are sorted in memory


def anchored_runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with one anchor: (document, start, strings, anchor - start, anchor hash).

    ``start`` counts from the beginning of the document. Documents are read as one block; no string
    crosses from one into the next.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < LENGTH:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.uint64))
    hashes = Prefixes(data).of_length(ANCHOR)
    low_bits = np.uint64((1 << PLACE_BITS) - 1)
    lowest = (hashes & ~low_bits) | (np.arange(len(hashes), dtype=np.uint64) & low_bits)
    width = 1
    while width * 2 <= SPAN:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[:len(hashes) - SPAN + 1], lowest[SPAN - width:])
    ends = np.cumsum([len(t) for t in texts])
    inside = np.ones(len(lowest) + 1, bool)
    inside[-1] = False
    for begin, end in zip([0, *ends.tolist()], ends.tolist()):
        inside[max(begin, end - LENGTH + 1):end] = False
    new = np.concatenate([[True], lowest[1:] != lowest[:-1]]) | np.concatenate([[True], ~inside[:-2]])
    begin = np.flatnonzero(new & inside[:-1])
    stop = np.flatnonzero(np.concatenate([new[1:], [True]]) & inside[:-1] | (inside[:-1] & ~inside[1:])) + 1
    anchor = begin + (((lowest[begin] & low_bits).astype(np.int64) - begin) & int(low_bits))
    owner = np.searchsorted(ends, begin, side="right")
    return owner, begin - np.concatenate([[0], ends])[owner], stop - begin, anchor - begin, hashes[anchor]


def _settled(h: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which anchors another text here has too, and which must be looked up elsewhere: one of equal ones is enough."""
    order = np.lexsort((own, h))
    first = np.flatnonzero(np.concatenate([[True], h[order][1:] != h[order][:-1]]))
    shared = np.minimum.reduceat(own[order], first) != np.maximum.reduceat(own[order], first)
    settled, ask = np.zeros(len(h), bool), np.zeros(len(h), bool)
    settled[order] = np.repeat(shared, np.diff(np.concatenate([first, [len(h)]])))
    ask[order[first]] = True
    return settled, ask


def _spread_anchors(parts: int):
    """(part, known, hashes, marks): the anchors of some texts, packed.

    Anchors that several of these texts have are ``known`` to be repeated and dealt out by text. One
    of each is dealt out by hash, to find those that other texts share.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for marks, texts in text_chunks(batches, 8 * CHUNK_BYTES):
            found = [anchored_runs(some) for some in _slices(texts)]
            sizes = np.cumsum([0, *(len(some) for some in _slices(texts))])
            h = np.concatenate([f[4] for f in found])
            if not len(h):
                continue
            own = np.array(marks, np.int64)[np.concatenate([f[0] + n for f, n in zip(found, sizes)])]
            settled, ask = _settled(h, own)
            by_hash = ((h[ask] >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)
            yield _dealt(by_hash, h[ask].astype(np.uint32), own[ask], False)
            yield _dealt((own[settled] % parts).astype(np.int32), h[settled].astype(np.uint32), own[settled], True)
    return run


def _slices(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Neighbouring texts, about ``CHUNK_BYTES`` together."""
    some, size = [], 0
    for text in texts:
        some.append(text)
        size += len(text)
        if size >= CHUNK_BYTES:
            yield some
            some, size = [], 0
    if some:
        yield some


def _dealt(part: np.ndarray, hashes: np.ndarray, marks: np.ndarray, known: bool) -> pa.RecordBatch:
    """(part, known, hashes, marks) with one row for each part."""
    order = np.argsort(part, kind="stable")
    part, hashes, marks = part[order], hashes[order], marks[order]
    cuts = np.flatnonzero(np.concatenate([np.ones(min(1, len(part)), bool), np.diff(part) != 0])).tolist()
    spans = list(zip(cuts, [*cuts[1:], len(part)]))
    return pa.RecordBatch.from_arrays([pa.array(part[cuts]), pa.array([known] * len(cuts), pa.bool_()), pa.array([hashes[a:b].tobytes() for a, b in spans], pa.binary()),
                                       pa.array([marks[a:b].tobytes() for a, b in spans], pa.binary())], ["part", "known", "hashes", "marks"])


def _unpacked(rows: list[tuple[bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """All hashes and marks of packed rows."""
    return np.frombuffer(b"".join(h for h, _ in rows), np.uint32), np.frombuffer(b"".join(m for _, m in rows), np.int64)


def _repeated_anchors(parts: int):
    """(part, known, hashes, marks): the anchors that more than one text has, now all dealt out by text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = []
        for batch in batches:
            yield batch.filter(batch.column(1))
            rest = batch.filter(pc.invert(batch.column(1)))
            asked += zip(rest.column(2).to_pylist(), rest.column(3).to_pylist())
        h, m = _unpacked(asked)
        if len(h):
            keep, _ = _settled(h, m)
            yield _dealt((m[keep] % parts).astype(np.int32), h[keep], m[keep], True)
    return run


def _by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(mark, hashes): one row per text with its repeated anchors."""
    h, m = _unpacked([row for b in batches for row in zip(b.column(2).to_pylist(), b.column(3).to_pylist())])
    order = np.argsort(m, kind="stable")
    h, m = h[order], m[order]
    cuts = np.flatnonzero(np.concatenate([np.ones(min(1, len(m)), bool), np.diff(m) != 0])).tolist()
    for i in range(0, len(cuts), 50_000):
        some = [*cuts[i:i + 50_001], len(m)][:50_001]
        yield pa.RecordBatch.from_arrays([pa.array(m[some[:-1]]), pa.array([np.unique(h[a:b]).tobytes() for a, b in zip(some, some[1:])], pa.binary())],
                                         ["mark", "hashes"])


def _repeated_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[bytes]]]:
    """(ids, marks, starts, strings, leads, runs) of the runs at repeated anchors, from (key, text, hashes)."""
    for batch in batches:
        hashes = iter(batch.column(2).to_pylist())
        for keys, texts in text_chunks(iter([batch])):
            ids, marks = (np.array([k[c] for k in keys], np.int64) for c in ("id", "mark"))
            owner, start, count, back, h = anchored_runs(texts)
            short, bounds = h.astype(np.uint32), np.searchsorted(owner, np.arange(len(ids) + 1))
            wanted = np.zeros(len(h), bool)
            for k in range(len(ids)):
                own = slice(bounds[k], bounds[k + 1])
                wanted[own] = np.isin(short[own], np.frombuffer(next(hashes), np.uint32))
            owner, start, count, back = owner[wanted], start[wanted], count[wanted], back[wanted]
            runs = [texts[o][s:s + n + LENGTH - 1] for o, s, n in zip(owner.tolist(), start.tolist(), count.tolist())]
            leads = np.frombuffer(b"".join(r[b:b + 8] for r, b in zip(runs, back.tolist())), ">u8").astype(np.uint64)
            yield ids[owner], marks[owner], start, count, leads, runs


def _leads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, _, _, _, leads, _ in _repeated_runs(batches):
        yield pa.RecordBatch.from_arrays([pa.array(leads.view(np.int64)), pa.array(ids)], ["lead", "id"])


def _deal_runs(splitters):
    """(range, places, runs): runs packed by key range; ``splitters`` has sorted (lead, id) pairs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leads_at, ids_at = splitters.value
        held: dict[int, list] = {}

        def out() -> pa.RecordBatch:
            columns = [pa.array(held, pa.int32()), pa.array([np.concatenate([x[0] for x in v]).tobytes() for v in held.values()], pa.binary()),
                       pa.array([b"".join(x[1] for x in v) for v in held.values()], pa.binary())]
            held.clear()
            return pa.RecordBatch.from_arrays(columns, ["range", "places", "runs"])

        size = 0
        for ids, marks, start, count, leads, runs in _repeated_runs(batches):
            target = np.searchsorted(leads_at, leads, side="left")
            upto = np.searchsorted(leads_at, leads, side="right")
            for k in np.flatnonzero(upto > target):
                target[k] += np.searchsorted(ids_at[target[k]:upto[k]], ids[k], side="left")
            spread = (upto > np.searchsorted(leads_at, leads, side="left")).astype(np.int64)
            order = np.argsort(target, kind="stable")
            places = np.stack([ids, marks, start, count, spread], axis=1)[order]
            cuts = np.flatnonzero(np.concatenate([np.ones(min(1, len(order)), bool), np.diff(target[order]) != 0])).tolist()
            for a, b in zip(cuts, [*cuts[1:], len(order)]):
                held.setdefault(int(target[order[a]]), []).append((places[a:b], b"".join(runs[k] for k in order[a:b].tolist())))
            size += sum(map(len, runs))
            if size >= 32 * CHUNK_BYTES:
                yield out()
                size = 0
        if held:
            yield out()
    return run


def equal_suffixes(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A number for each position in ``at``, the same for positions where the same 50 bytes start.

    Multikey quicksort: suffixes are sorted by their next eight bytes, and only those that are
    still equal to another go on to the eight after them.
    """
    windows = np.lib.stride_tricks.sliding_window_view(data, 8)
    group = np.zeros(len(at), np.int64)
    open_rows, groups = np.arange(len(at)), 1
    for depth in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        if not len(open_rows):
            break
        key = windows[at[open_rows] + depth].copy().view(">u8").ravel()
        order = np.lexsort((key, group[open_rows]))
        rows, key = open_rows[order], key[order]
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (group[rows[1:]] != group[rows[:-1]])])
        group[rows] = groups + np.cumsum(new)
        groups += int(new.sum()) + 1
        alone = new & np.concatenate([new[1:], [True]])
        open_rows = rows[~alone]
    return group


def _compare_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, mark, start, mask, run) for one key range.

    Without ``run``, bit k of ``mask`` says that the k-th string from ``start`` also starts in a document
    with a smaller id. With it, these strings of ``run`` are new here in this range, but their key is
    spread over several ranges.
    """
    packed = [(p, r) for b in batches for p, r in zip(b.column(1).to_pylist(), b.column(2).to_pylist())]
    if not packed:
        return
    ids, marks, start, count, spread = np.frombuffer(b"".join(p for p, _ in packed), np.int64).reshape(-1, 5).T
    block = b"".join(r for _, r in packed)
    del packed
    ends = np.cumsum(count + LENGTH - 1)
    begins = ends - count - LENGTH + 1

    # Equal runs are compared once, for the smallest document that has them.
    order = np.argsort(ids, kind="stable")
    seen: dict[bytes, int] = {}
    same = np.empty(len(ids), np.int64)
    for k, a, b in zip(order.tolist(), begins[order].tolist(), ends[order].tolist()):
        same[k] = seen.setdefault(block[a:b], k)
    del seen
    mask = np.where(ids > ids[same], (np.int64(1) << count) - 1, 0)
    runs = np.flatnonzero(ids == ids[same])

    owner = np.repeat(runs, count[runs])
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(count[runs]) - count[runs], count[runs])
    at = begins[owner] + nth
    group = equal_suffixes(np.frombuffer(block, np.uint8), at)
    order = np.lexsort((ids[owner], group))
    new = np.concatenate([[True], np.diff(group[order]) != 0])
    smallest = ids[owner[order]][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    earlier = smallest < ids[owner[order]]
    repeat = order[earlier]
    found = np.zeros(len(ids), np.int64)
    np.bitwise_or.at(found, owner[repeat], np.int64(1) << nth[repeat])
    mask |= found

    new_here = np.zeros(len(ids), np.int64)
    fresh = order[~earlier]
    np.bitwise_or.at(new_here, owner[fresh], np.int64(1) << nth[fresh])
    new_here[spread == 0] = 0
    for masks, with_run in ((mask, False), (new_here, True)):
        out = np.flatnonzero(masks)
        for i in range(0, len(out), 100_000):
            some = out[i:i + 100_000]
            texts = [block[a:b] if with_run else None for a, b in zip(begins[some].tolist(), ends[some].tolist())]
            columns = [pa.array(ids[some]), pa.array(marks[some]), pa.array(start[some]), pa.array(masks[some]), pa.array(texts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "mark", "start", "mask", "run"])


def _across(new: DataFrame) -> DataFrame:
    """Which strings of runs (id, mark, start, mask, run) from several ranges also start in a document with a smaller id."""
    place = ["id", "mark", "start"]
    runs = new.join(new.groupBy("run").agg(F.min("id").alias("earliest")), "run")
    # Of equal runs, the first still has to be compared with other runs, string by string.
    bits = F.filter(F.sequence(F.lit(0), F.lit(SPAN - 1)), lambda k: F.call_function("getbit", F.col("mask"), k) == 1)
    strings = (runs.where("earliest = id").select(*place, "run", F.explode(bits).alias("nth"))
               .select(*place, "nth", F.substring("run", F.col("nth") + 1, F.lit(LENGTH)).alias("string")))
    first = strings.groupBy("string").agg(F.min("id").alias("earliest"))
    repeated = strings.join(first, "string").where("earliest < id").select("id", "mark", (F.col("start") + F.col("nth")).alias("start"), F.lit(1).cast("bigint").alias("mask"))
    return runs.where("earliest < id").select(*place, "mask").unionByName(repeated)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The columns of ``REMOVED`` from (id, text, copy, cuts); a copy has nothing of its own."""
    for batch in batches:
        rows = []
        for i, text, copy, cuts in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), batch.column(2).to_pylist(), batch.column(3)):
            raw = text.as_py() or b""
            change = np.zeros(len(raw) + 1, np.int32)
            if copy and len(raw) >= LENGTH:
                change[0] = 1
            for cut in cuts.as_py() or []:
                at = cut["start"] + np.flatnonzero(cut["mask"] >> np.arange(SPAN) & 1)
                np.add.at(change, at, 1)
                np.add.at(change, at + LENGTH, -1)
            gone = np.cumsum(change[:-1], dtype=np.int32) > 0
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
            kept = np.frombuffer(raw, np.uint8)[~gone].tobytes() if len(edges) else raw
            rows.append((i, len(raw), int(gone.sum()), len(edges) // 2, edges.tolist(), hashlib.sha256(kept).hexdigest(), kept))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), REMOVED.types)], schema=REMOVED)


REMOVED = pa.schema([("id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                     ("borders", pa.list_(pa.int64())), ("kept_sha256", pa.string()), ("kept", pa.binary())])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte that a 50-byte string covers which also starts in a document with a smaller id.

    Texts are UTF-8 bytes, NULL is empty, and strings are looked up in the texts as given, so
    overlaps count. Returns ``id_col`` (an integer), ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs), ``borders`` (where each run starts and ends), ``kept_sha256`` and
    ``kept`` (the bytes left; a cut may fall inside a character), one row per document. Repeats
    within one document stay, and so do those between rows with the same id. Other columns are not read.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.struct("id", "mark").alias("key")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), text.alias("text"), F.md5(text).alias("digest"), F.xxhash64(text).alias("mark"))

    # Of equal texts, only the first can have anything of its own.
    anchors = "part int, known boolean, hashes binary, marks binary"
    repeated = (texts.select("mark", "text").mapInArrow(_spread_anchors(parts), anchors)
                .repartition(parts, "part").mapInArrow(_repeated_anchors(parts), anchors)
                .repartition(parts, "part").mapInArrow(_by_text, "mark bigint, hashes binary"))
    firsts = texts.groupBy("digest", "mark").agg(F.min("id").alias("first"))
    marked = staged(firsts.join(repeated, "mark", "left").select("digest", "mark", "first", "hashes"), "repeated-anchors")
    own = marked.where("hashes is not null").select(F.col("first").alias("id"), "mark", "hashes")

    sample = own.orderBy("mark").limit(SAMPLE)
    leads = sorted((r["lead"] % (1 << 64), r["id"]) for r in texts.join(F.broadcast(sample), ["id", "mark"]).select(key, "text", "hashes")
                   .mapInArrow(_leads, "lead bigint, id bigint").collect())
    run_bytes = (own.agg(F.sum(F.octet_length("hashes"))).first()[0] or 0) // 4 * RUN_BYTES
    ranges = 1 + run_bytes // RANGE_BYTES
    cuts = [leads[len(leads) * k // ranges] for k in range(1, ranges)] if leads else []
    splitters = spark.sparkContext.broadcast((np.array([c[0] for c in cuts], np.uint64), np.array([c[1] for c in cuts], np.int64)))
    compared = staged(texts.join(own, ["id", "mark"]).select(key, "text", "hashes")
                      .mapInArrow(_deal_runs(splitters), "range int, places binary, runs binary").repartitionById(ranges, "range")
                      .mapInArrow(_compare_range, "id bigint, mark bigint, start bigint, mask bigint, run binary"), "compared-ranges")
    found = (compared.where("run is null").drop("run").unionByName(_across(compared.where("run is not null")))
             .groupBy(F.col("id").alias("first"), "mark").agg(F.collect_list(F.struct("start", "mask")).alias("cuts")))
    plan = marked.select("digest", "mark", "first").join(found, ["first", "mark"], "left").drop("mark")
    out = "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, borders array<bigint>, kept_sha256 string, kept binary"
    return (texts.join(plan, "digest").select("id", "text", (F.col("id") > F.col("first")).alias("copy"), "cuts")
            .mapInArrow(_remove, out).withColumnRenamed("id", id_col))
