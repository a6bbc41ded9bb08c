"""Short codes for vectors: each part of a vector becomes the index of the nearest entry in its codebook.

The codebooks are learned by Lloyd's rounds over resident members. A member is one part of one
vector. It lives with the owner of its (position, entry, salt), where the salt spreads an entry
with very many members over several owners. In each round, owners reassign their members where
they are; only members whose entry changes move to another owner. The new entries are the
averages of the resident members, of which each owner passes on no more than sums and counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.sources.staging import staged

SCALE = 256
LARGEST = 1 << 27  # keeps squared distances within 64 bits
SLICE = 2048  # vectors compared at once
MEMBER = "position int, entry int, salt int, values array<bigint>"
OWNER = ["position", "entry", "salt"]


@dataclass(frozen=True)
class Codebooks:
    """Integer codebooks by (position, entry, component) for vectors of ``size`` components."""

    entries: np.ndarray
    size: int

    def digest(self) -> str:
        """SHA-256 of all components in decimal, in order, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def usable(vector: Column) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(x - x == 0, F.lit(False))), F.lit(False))


def whole_numbers(vectors: pa.Array, size: int, parts: int) -> np.ndarray:
    """Vectors of ``size`` components as integers by (vector, position, component), filled up with zeros to equal parts."""
    width = max(1, -(-size // parts))
    out = np.zeros((len(vectors), parts * width), np.int64)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size) if size else out[:, :0]
    out[:, :size] = np.clip(np.floor(flat * float(SCALE)), -LARGEST, LARGEST)
    return out.reshape(-1, parts, width)


def nearest(values: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry, the lowest of equally near ones, and its squared distance."""
    entries, distances = np.empty(len(values), np.int32), np.empty(len(values), np.int64)
    for i in range(0, len(values), SLICE):
        squares = ((values[i:i + SLICE, None, :] - codebook[None]) ** 2).sum(axis=2)
        entries[i:i + SLICE] = squares.argmin(axis=1)
        distances[i:i + SLICE] = squares.min(axis=1)
    return entries, distances


def _members(books: Codebooks):
    """Every part of (salt, vector) as a member of its nearest entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = whole_numbers(batch.column(1), books.size, len(books.entries))
            starts = pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[2])
            for position, codebook in enumerate(books.entries):
                own = np.ascontiguousarray(values[:, position])
                columns = [pa.array(np.full(len(own), position, np.int32)), pa.array(nearest(own, codebook)[0]), batch.column(0),
                           pa.ListArray.from_arrays(starts, pa.array(own.ravel()))]
                yield pa.RecordBatch.from_arrays(columns, [*OWNER, "values"])
    return run


def _reassigned(books: Codebooks):
    """Members with the entry that is nearest to them now."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position = batch.column(0).to_numpy()
            values = batch.column(3).flatten().to_numpy().reshape(len(position), -1)
            now = np.empty(len(position), np.int32)
            for p in np.unique(position):
                now[position == p], _ = nearest(values[position == p], books.entries[p])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(now)], [*OWNER, "values", "nearest"])
    return run


def _averages(members: DataFrame, entries: np.ndarray) -> np.ndarray:
    """``entries``, each replaced by the average of its members, rounded down; those without members stay."""
    sums = [F.sum(F.col("values")[i]) for i in range(entries.shape[2])]
    totals = members.groupBy("position", "entry").agg(F.count(F.lit(1)).alias("n"), F.array(*sums).alias("sums"))
    out = entries.copy()
    for row in totals.collect():  # one row for each entry at most
        out[row.position, row.entry] = [s // row.n for s in row.sums]
    return out


def learn_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 16,
                    entries: int = 64, rounds: int = 2) -> Codebooks | None:
    """One codebook for each of ``parts`` equal parts of the vectors; None if no vector is usable.

    Vectors that are NULL or hold a NULL or non-finite component are left out, and so are those of
    another length than the first. Components count as ``floor(256 * x)``, cut off at 2**27 either
    way. A codebook starts as that part of the vectors with the smallest ids: NULL ids come last,
    and of repeated ids the smaller vector comes first.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(usable(F.col("vector")))
    first = [r.vector for r in rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()]
    if not first:
        return None
    size = len(first[0])
    seeds = pa.array([v for v in first if len(v) == size], pa.list_(pa.float64()))
    books = Codebooks(whole_numbers(seeds, size, parts).transpose(1, 0, 2).copy(), size)
    salts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.where(F.size("vector") == size).select(F.pmod(F.xxhash64("id", "vector"), F.lit(salts)).cast("int").alias("salt"), "vector")
    members = staged(salted.mapInArrow(_members(books), MEMBER).repartition(*OWNER), "members")
    for done in range(1, rounds + 1):
        books = Codebooks(_averages(members, books.entries), size)
        if done < rounds:
            judged = staged(members.mapInArrow(_reassigned(books), f"{MEMBER}, nearest int"), "judged-members")
            moved = judged.where("nearest <> entry").select("position", F.col("nearest").alias("entry"), "salt", "values")
            members = judged.where("nearest = entry").drop("nearest").unionByName(staged(moved.repartition(*OWNER), "moved-members"))
    return books


def _encoded(books: Codebooks):
    """(row, vector) with the vector replaced by its code and error."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = whole_numbers(batch.column(1), books.size, len(books.entries))
            found = [nearest(np.ascontiguousarray(values[:, p]), codebook) for p, codebook in enumerate(books.entries)]
            codes = ["".join(f"{d:02x}" for d in row) for row in np.stack([e for e, _ in found], axis=1).tolist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.string()), pa.array(sum(d for _, d in found))], ["row", "code", "error"])
    return run


def encode_vectors(vectors: DataFrame, books: Codebooks | None, vector_col: str = "embedding") -> DataFrame:
    """The usable vectors' rows with ``code`` and ``error`` instead of the vector.

    ``code`` has two hexadecimal digits for each part, ``error`` is the squared distance between the
    vector's integers and those of its entries. Vectors of another length than the codebooks' are left out.
    """
    others = [c for c in vectors.columns if c not in (vector_col, "code", "error")]
    row = F.struct(*(F.col(f"`{c}`") for c in others)).alias("row")
    kept = vectors.select(row, F.col(vector_col).cast("array<double>").alias("vector"))
    kept = kept.where(usable(F.col("vector")) & (F.size("vector") == (books.size if books else -1)))
    kind = kept.schema["row"].dataType.simpleString()
    done = kept.mapInArrow(_encoded(books), f"row {kind}, code string, error bigint") if books else kept.selectExpr("row", "'' as code", "0L as error")
    return done.select("row.*", "code", "error")
