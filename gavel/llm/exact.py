"""Exact deduplication of texts through an extendible-hash index on shared files.

Every text has a 64-bit key. The leading bits of the key choose a bucket through a directory,
which doubles until no bucket of several keys holds more bytes than it should. Each bucket has
an owner task. It receives the bucket's texts, chains those with the same key and compares
them byte for byte, so texts that only share a key stay apart. The owners write what they find to
the index, without the texts.

A key with many bytes (a text with very many copies) is dealt in parts to several owners, whose
counts are added up. Everything is a plan of built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.sources.staging import staged

ASCII_SPACE = r"[\x20\x09-\x0D]+"
BUCKET_BYTES = 4 << 20
PARTS_PER_BUCKET = 8
#: The directory goes to every task, so for very large inputs buckets grow instead of their number.
MAX_BUCKETS = 1 << 17
MAX_BITS = 20


def one_space(text: Column) -> Column:
    """``text`` with each run of ASCII white space replaced by one space; NULL becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), ASCII_SPACE, " ")


def _slot(bits: int) -> Column:
    return F.shiftrightunsigned("key", 64 - bits)


def directory(loads: dict[int, int], bits: int, capacity: int) -> list[tuple[int, int]]:
    """The (slot, bucket) pairs of an extendible-hash directory with ``2**bits`` slots.

    ``loads`` has the load of each slot. Starting from one bucket for all slots, a bucket
    with a load over ``capacity`` is split in two until it is a single slot. A bucket is named
    by its first slot.
    """
    out, todo = [], [(0, 1 << bits)]
    while todo:
        first, width = todo.pop()
        slots = range(first, first + width)
        if width > 1 and sum(loads.get(s, 0) for s in slots) > capacity:
            todo += [(first, width // 2), (first + width // 2, width // 2)]
        else:
            out += [(s, first) for s in slots]
    return sorted(out)


def plan_directory(keys: DataFrame, total: int, capacity: int) -> tuple[int, list[tuple[int, int]]]:
    """The directory for ``keys`` (key, load) and the number of its bits.

    It doubles while a slot of several keys is overfull, up to ``2**MAX_BITS`` slots; an owner
    works through a bucket that is still too large by spilling.
    """
    bits = min(MAX_BITS, max(1, (total // capacity).bit_length() + 1))
    while True:
        slots = keys.groupBy(_slot(bits).alias("slot")).agg(F.sum("load").alias("load"), F.count(F.lit(1)).alias("keys")).collect()
        if bits == MAX_BITS or not any(r["load"] > capacity and r["keys"] > 1 for r in slots):
            return bits, directory({r["slot"]: r["load"] for r in slots}, bits, capacity)
        bits = min(MAX_BITS, bits + 2)


def equal_texts(docs: DataFrame, id_col: str, text: Column, measures: dict[str, Column] | None = None,
                bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Group rows whose ``text`` is the same, byte for byte.

    Returns one row per row of ``docs``: ``id``, ``keep_id`` (smallest id of its group),
    ``group_size``, ``digest`` (SHA-256 of the text, lowercase hex) and ``measures``, columns
    computed from ``text``. NULL texts must be replaced by the caller. A NULL id never becomes
    ``keep_id`` unless its group has no other.
    """
    measures = measures or {}
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("key", F.xxhash64("text"))
    keys = staged(texts.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("text") + 16).alias("bytes")), "text-keys")
    total = keys.agg(F.sum("bytes")).first()[0] or 0
    capacity = max(bucket_bytes, total // MAX_BUCKETS)
    parts = F.least("n", F.ceil(F.col("bytes") * PARTS_PER_BUCKET / capacity))
    sized = keys.select("key", parts.alias("parts"), F.ceil(F.col("bytes") / parts).alias("load"))
    bits, slots = plan_directory(sized, total, capacity)

    # Keys of several parts have over an eighth of a bucket each, so they are few.
    divided = F.broadcast(sized.where("parts > 1").select("key", "parts"))
    owners = F.broadcast(spark.createDataFrame(slots, "slot bigint, bucket bigint"))
    dealt = (texts.join(divided, "key", "left").withColumn("slot", _slot(bits)).join(owners, "slot")
             .withColumn("part", F.coalesce(F.pmod(F.xxhash64("id"), "parts"), F.lit(0)))
             .repartition("bucket", "part"))
    chain = Window.partitionBy("bucket", "part", "key", "text")
    index = staged(dealt.select("key", "parts", "id", F.min("id").over(chain).alias("keep_id"), F.count(F.lit(1)).over(chain).alias("group_size"),
                                F.sha2("text", 256).alias("digest"), *(c.alias(name) for name, c in measures.items())), "text-index")

    columns = ["id", "keep_id", "group_size", "digest", *measures]
    spread = index.where("parts is not null")
    groups = F.broadcast(spread.groupBy("key", "digest").agg(F.min("keep_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    return (index.where("parts is null").select(columns)
            .unionByName(spread.drop("keep_id", "group_size").join(groups, ["key", "digest"]).select(columns)))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every document, the one that stays of those with the same text.

    Texts are equal when they are identical after each run of ASCII white space is replaced by
    one space; a NULL text counts as empty. Returns ``id_col``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` (of the normalised text), one row per input row; other columns
    are not read. An empty table gives an empty result. A row repeated with its id is reported
    as often as it occurs, with the copies counted in ``group_size``.
    """
    return (equal_texts(docs, id_col, one_space(F.col(text_col)))
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each text, that with the smallest id; a NULL id stays only where a text has no other.

    Different texts all stay, also when they share an id or have none.
    """
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(F.col(id_col).alias("__kept"), F.col("text_sha256").alias("__kept_text"))
    same = F.col(id_col).eqNullSafe(F.col("__kept")) & (F.col("__text") == F.col("__kept_text"))
    return (docs.withColumn("__text", F.sha2(one_space(F.col(text_col)), 256)).join(kept, same, "left_semi")
            .dropDuplicates(["__text"]).drop("__text"))
