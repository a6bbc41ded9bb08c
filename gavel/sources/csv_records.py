"""Records of large quoted CSV files, read by many tasks.

A quoted field may hold line breaks, so a task that starts in the middle of a file cannot tell
whether its first line starts a record. The number of quotes before it can: it is even between
records and odd inside a quoted field. So the quotes of every block are counted first, and with the
sums each block is cut into records on its own. What a block has of a record that crosses its
borders is put together afterwards; only blocks with such records are read again for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RECORD = "file string, block bigint, place int, starts boolean, text string"
BLOCK = ["file", "block"]


def _records(batches: Iterator[pa.RecordBatch], crossing: bool) -> Iterator[pa.RecordBatch]:
    """The columns of ``RECORD`` from lines (file, block, quotes before the block, text) in order.

    Gives the records that lie within their block or, if ``crossing``, only what the block has of others,
    where ``starts`` is false if the record begins in an earlier block. ``place`` is the number of the first line
    in its block. Lines of a record are joined by line feeds again; a record of one line is passed on as it came.
    """
    current, quotes, place, open_lines, starts, first = None, 0, 0, [], True, 0
    for batch in batches:
        out: list[tuple] = []
        file, block, before, text = batch.columns
        counts = pc.count_substring(text, '"').to_numpy(zero_copy_only=False)
        changes = pc.or_(pc.not_equal(file[1:], file[:-1]), pc.not_equal(block[1:], block[:-1])).to_numpy(zero_copy_only=False)
        borders = [0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows] if batch.num_rows else []
        for begin, end in zip(borders, borders[1:]):
            key = (file[begin].as_py(), block[begin].as_py())
            if key != current:
                if open_lines and crossing:
                    out.append((*current, first, starts, "\n".join(open_lines)))
                current, quotes, place, open_lines = key, before[begin].as_py(), 0, []
            sums = quotes + np.cumsum(counts[begin:end], dtype=np.int64)
            closed = sums % 2 == 0
            outside = np.concatenate([[quotes % 2 == 0], closed[:-1]])
            shared = np.flatnonzero(~(outside & closed))
            for i, line in zip(shared.tolist(), text.take(pa.array(begin + shared)).to_pylist()):
                if not open_lines:
                    starts, first = bool(outside[i]), place + i
                open_lines.append(line)
                if closed[i]:
                    if starts != crossing:
                        out.append((*current, first, starts, "\n".join(open_lines)))
                    open_lines = []
            if not crossing:
                alone = np.flatnonzero(outside & closed)
                lines = batch.slice(begin, end - begin).take(pa.array(alone))
                found = [_batch([lines.column(0), lines.column(1), place + alone, np.ones(len(alone), bool), lines.column(3)])]
                if out:
                    found = pa.Table.from_batches([*found, _batch(list(zip(*out)))]).sort_by("place").combine_chunks().to_batches()
                    out = []
                yield from found
            quotes, place = int(sums[-1]), place + end - begin
        if out:
            yield _batch(list(zip(*out)))
    if open_lines and crossing:
        yield _batch([[v] for v in (*current, first, starts, "\n".join(open_lines))])


def _batch(columns: list) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.string()]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, kinds)],
                                      ["file", "block", "place", "starts", "text"])


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``header`` (whether it is the file's first record) and ``text`` of each record under ``path``.

    Files are UTF-8; quotes stand only around fields and, doubled, inside quoted ones. Line breaks
    within a field are kept; blank records are left out.
    """
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("text")))
    quotes = F.octet_length("text") - F.octet_length(F.replace("text", F.lit('"'), F.lit("")))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy(*BLOCK).agg(F.sum(quotes).alias("quotes"))
              .select(*BLOCK, "quotes", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)).alias("before")))

    def cut(some: DataFrame, crossing: bool) -> DataFrame:
        # One row per block: fewer than the splits that Spark's driver lists for the scan.
        return (lines.join(F.broadcast(some), BLOCK).select(*BLOCK, "before", "text")
                .mapInArrow(partial(_records, crossing=crossing), RECORD))

    whole = cut(blocks, crossing=False).select(*BLOCK, "place", "text")
    in_file = Window.partitionBy("file").orderBy("block", "place")
    pieces = (cut(blocks.where("before % 2 = 1 or (before + quotes) % 2 = 1"), crossing=True)
              .withColumn("record", F.count_if("starts").over(in_file)))
    ordered = F.sort_array(F.collect_list(F.struct("block", "place", "text")))
    joined = (pieces.groupBy("file", "record").agg(ordered.alias("pieces"))
              .select("file", F.col("pieces")[0].block.alias("block"), F.col("pieces")[0].place.alias("place"),
                      F.array_join(F.transform("pieces", lambda p: p.text), "\n").alias("text")))
    text = F.when(F.endswith("text", F.lit("\r")), F.left("text", F.length("text") - 1)).otherwise(F.col("text"))
    return (whole.unionByName(joined)
            .select("file", ((F.col("block") == 0) & (F.col("place") == 0)).alias("header"), text.alias("text")).where("text <> ''"))
