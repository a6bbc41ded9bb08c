"""Raw feed scans: headed CSV read as text, stored tables by name or by path.

A feed is read with every column as STRING and Spark's CSV defaults otherwise:
empty fields become NULL, spaces and the word ``NULL`` are kept as text, and
fields bind to columns by position. Callers may pass further reader options
(``escape='"'``, ``multiLine=True``, ``enforceSchema=False``). A :class:`FeedFolder` of
CSV files reads quoted text as it was written, line breaks included.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.sources.csv_records import csv_records

FEEDS = ("buyers", "sales", "transactions")


def feed_location(root: str, layer: str, entity: str) -> str:
    """Where a layer keeps an entity: ``<root>/source/<entity>`` for raw feeds, else ``<root>/<layer>/<layer>/<entity>``."""
    if layer == "source":
        return f"{root}/source/{entity}"
    return f"{root}/{layer}/{layer}/{entity}"


def csv_raw_scan(spark: SparkSession, path: str, **options) -> DataFrame:
    """Load a headed CSV file or directory with every column as a nullable STRING."""
    return spark.read.options(header="true", inferSchema="false", **options).csv(path)


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read a whole catalog table by name."""
    return spark.table(name)


def path_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored table by its storage path (Parquet unless told otherwise)."""
    return spark.read.format(fmt).load(path)


@dataclass(frozen=True)
class FeedFolder:
    """A folder holding the raw feeds as text-typed tables, one per feed.

    ``fmt='parquet'`` expects ``<folder>/source_<feed>.parquet``; ``fmt='csv'`` expects
    headed CSV directories at ``<folder>/source/<feed>``, the layout a storage root uses. There,
    empty text is NULL, and each bid's ``source_file`` is the file it was read from.
    """

    folder: str
    fmt: str = "parquet"

    def path(self, feed: str) -> str:
        if self.fmt == "csv":
            return feed_location(self.folder, "source", feed)
        return f"{self.folder}/source_{feed}.{self.fmt}"

    def read(self, spark: SparkSession, feed: str) -> DataFrame:
        if self.fmt == "csv":
            return self._read_csv(spark, feed)
        return path_scan(spark, self.path(feed), self.fmt)

    def _read_csv(self, spark: SparkSession, feed: str) -> DataFrame:
        """Headed CSV files as text, bound by position; large files are read by several tasks."""
        names = csv_raw_scan(spark, self.path(feed), escape='"').columns
        fields = F.from_csv("text", ", ".join(f"c{i} string" for i in range(len(names))), {"escape": '"', "multiLine": "true"})
        records = csv_records(spark, self.path(feed)).where("not header").select("file", fields.alias("fields"))
        columns = [F.nullif(F.col(f"fields.c{i}"), F.lit("")).alias(c) for i, c in enumerate(names) if c != "source_file"]
        return records.select(*columns, *([F.col("file").alias("source_file")] if feed == "transactions" else []))

    def files(self, spark: SparkSession) -> DataFrame:
        """``path``, ``length`` and ``modificationTime`` of the three feeds' files, none of which is opened."""
        return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([self.path(feed) for feed in FEEDS])
                .select("path", "length", "modificationTime"))

    def buyers(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "buyers")

    def sales(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "sales")

    def transactions(self, spark: SparkSession) -> DataFrame:
        return self.read(spark, "transactions")

    def landing_lines(self, spark: SparkSession) -> DataFrame:
        return spark.read.format(self.fmt).load(f"{self.folder}/landing_lines.{self.fmt}")
