"""Published tables: Parquet data in parts, named in Spark's catalog.

A table's data lies in parts, each a folder of files. The parts of one version are the partitions of a catalog table, and the published name is a view of it
without the technical partition column. So there are two ways to change a table, both a
single step in the catalog, before which all data is completely written:

* a new version is a new list of parts, old ones among them where nothing changed, and the view
  is replaced. Readers see either the old or the new contents, and a failed write leaves the old.
* an appended batch is one more partition. A part knows the stream and number of its batch, so a
  batch that is written again after a stop is recognised and left out.

Old data is left where it is; removing it is a storage housekeeping task outside this library.
One job at a time may change a table.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.session import warehouse_dir

LAYER_PROPERTY = "gavel.layer"
FINGERPRINT_PROPERTY = "gavel.input_fingerprint"
TABLE_PROPERTY = "gavel.table"
LOADED_PROPERTY = "gavel.loaded."
PART = "_part"
BASE = "base"


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _name(text: str) -> str:
    return "`" + text.replace("`", "``") + "`"


def batch_of(part: str) -> tuple[str, int]:
    """The stream and number of the batch that a part holds."""
    found = re.search(r"/([^/]+?)-(\d{9,})-[0-9a-f]{12}(/|$)", part)
    return (found[1], int(found[2])) if found else (BASE, 0)


def holds_batch(stream: str, number: int | None = None) -> Column:
    """Whether the part in column ``PART`` holds the batch of a stream, or any of its batches."""
    digits = "[0-9]{9,}" if number is None else f"{number:09d}"
    return F.col(PART).rlike(f"/{re.escape(stream)}-{digits}-[0-9a-f]{{12}}$")


def bucket_of(part: str) -> int:
    """The bucket that a part of a bucketed table holds."""
    return int(part.rpartition("/bucket=")[2])


def _path(location: str) -> str:
    """A location without its scheme, in which the same file is written in several ways."""
    return unquote(urlparse(location).path)


@dataclass
class Warehouse:
    """A catalog database plus a storage root holding its tables' data."""

    spark: SparkSession
    database: str = "gavel"
    root: str | None = None

    def __post_init__(self):
        if self.root is None:
            self.root = f"{warehouse_dir(self.spark)}/{self.database}_tables"
        self.root = self.root.rstrip("/")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_name(self.database)}")

    def qualified(self, name: str) -> str:
        return f"{_name(self.database)}.{_name(name)}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def _parted(self, name: str) -> str:
        """The catalog table behind a published name."""
        return self.qualified(self._all_properties(name)[TABLE_PROPERTY])

    def read_with_parts(self, name: str) -> DataFrame:
        """The table with the column ``PART``, which says where each row is stored."""
        return self.spark.table(self._parted(name))

    def read(self, name: str, part: Column | None = None) -> DataFrame:
        """The table, or its rows in parts that meet a condition on the column ``PART``."""
        rows = self.read_with_parts(name)
        return (rows if part is None else rows.where(part)).drop(PART)

    def parts(self, name: str) -> list[str]:
        """The folders with the table's data."""
        return [unquote(r.partition.partition("=")[2]) for r in self.spark.sql(f"SHOW PARTITIONS {self._parted(name)}").collect()]

    def _files(self, folders: list[str]) -> DataFrame:
        """``folder`` and ``length`` of each data file in some folders and those in them; no file is opened."""
        files = self.spark.read.format("binaryFile").options(pathGlobFilter="*.parquet", recursiveFileLookup="true").load(folders)
        return files.select(F.regexp_extract("path", "^(.*)/[^/]*$", 1).alias("folder"), "length")

    def part_sizes(self, name: str) -> dict[str, tuple[int, int]]:
        """For each part, how many files it has and their bytes."""
        parts = self.parts(name)
        sizes = {_path(r.folder): (r.files, r.bytes) for r in
                 self._files(parts).groupBy("folder").agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")).collect()}
        return {p: sizes.get(_path(p), (0, 0)) for p in parts}

    def _all_properties(self, name: str) -> dict[str, str]:
        return {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()}

    def properties(self, name: str) -> dict[str, str]:
        """The table's layer tag and the properties given when it was published."""
        return {k: v for k, v in self._all_properties(name).items() if k != TABLE_PROPERTY and not k.startswith((LOADED_PROPERTY, "spark.", "transient_"))}

    def comment(self, name: str) -> str | None:
        return self.spark.catalog.getTable(f"{self.database}.{name}").description

    def loaded(self, name: str) -> dict[str, int]:
        """For each stream, the number of the last batch that the table holds."""
        found = {k[len(LOADED_PROPERTY):]: int(v) for k, v in self._all_properties(name).items() if k.startswith(LOADED_PROPERTY)}
        for stream, number in map(batch_of, self.parts(name)):
            if stream != BASE:
                found[stream] = max(number, found.get(stream, 0))
        return found

    def _new_part(self, name: str, stream: str = BASE, number: int = 0) -> str:
        return f"{self.root}/{name}/{stream}-{number:09d}-{uuid.uuid4().hex[:12]}"

    def _write(self, df: DataFrame, name: str, stream: str = BASE, number: int = 0) -> str:
        part = self._new_part(name, stream, number)
        df.write.mode("errorifexists").parquet(part)
        return part

    def _add_parts(self, table: str, parts: list[str]) -> None:
        for i in range(0, len(parts), 500):
            added = " ".join(f"PARTITION ({PART} = {_quote(p)}) LOCATION {_quote(p)}" for p in parts[i:i + 500])
            self.spark.sql(f"ALTER TABLE {table} ADD {added}")

    def _publish_parts(self, name: str, schema: T.StructType, parts: list[str], layer: str, comment: str, properties: dict[str, str],
                       loaded: dict[str, int] | None = None) -> DataFrame:
        """Make ``name`` consist of ``parts``."""
        version = f"{name}__{time.time_ns()}"
        columns = T.StructType([T.StructField(f.name, f.dataType) for f in schema] + [T.StructField(PART, T.StringType())])
        old = self._parted(name) if self.exists(name) else None
        self.spark.sql(f"CREATE TABLE {self.qualified(version)} ({columns.toDDL()}) USING parquet PARTITIONED BY ({PART}) "
                       f"LOCATION {_quote(f'{self.root}/{name}')}")
        self._add_parts(self.qualified(version), parts)
        props = {**properties, LAYER_PROPERTY: layer, TABLE_PROPERTY: version, **{LOADED_PROPERTY + s: str(n) for s, n in (loaded or {}).items()}}
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} COMMENT {_quote(comment)} "
                       f"TBLPROPERTIES ({', '.join(f'{_quote(k)} = {_quote(v)}' for k, v in props.items())}) "
                       f"AS SELECT {', '.join(_name(f.name) for f in schema)} FROM {self.qualified(version)}")
        if old:
            self.spark.sql(f"DROP TABLE {old}")
        return self.read(name)

    def publish(self, df: DataFrame, name: str, layer: str, comment: str,
                properties: dict[str, str] | None = None) -> DataFrame:
        """Store ``df`` as table ``name`` with a comment and layer tag, replacing any old contents and finished batches."""
        return self._publish_parts(name, df.schema, [self._write(df, name)], layer, comment, properties or {})

    def publish_query(self, query: str, name: str, layer: str, comment: str,
                      properties: dict[str, str] | None = None) -> DataFrame:
        """Store the result of one SQL query as table ``name``; if the query fails, the old table stays as it was."""
        return self.publish(self.spark.sql(query), name, layer, comment, properties)

    def append(self, df: DataFrame, name: str, stream: str, number: int, layer: str, comment: str) -> bool:
        """Add ``df`` to table ``name`` as a batch of a stream, unless the table has that batch or a later one.

        Returns whether the rows were added. Without the table, it is made from them.
        """
        if self.exists(name):
            if self.loaded(name).get(stream, -1) >= number:
                return False
            self._add_parts(self._parted(name), [self._write(df, name, stream, number)])
        else:
            self._publish_parts(name, df.schema, [self._write(df, name, stream, number)], layer, comment, {})
        return True

    def _next_version(self, name: str, parts: list[str]) -> DataFrame:
        """The table with other parts; its metadata and finished batches stay."""
        props = self.properties(name)
        return self._publish_parts(name, self.read(name).schema, parts, props.pop(LAYER_PROPERTY, ""), self.comment(name) or "", props, self.loaded(name))

    def rewrite(self, name: str, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Replace table ``name`` with ``transform(current contents)`` of the same columns, keeping its metadata."""
        return self._next_version(name, [self._write(transform(self.read(name)), name)])

    def replace_parts(self, name: str, gone: list[str], df: DataFrame, split: str | None = None) -> DataFrame:
        """Put ``df`` in the place of some parts; all others stay as they are.

        With ``split``, a column of small integers, rows that differ in it go to parts of their own.
        """
        run = self._new_part(name)
        if split:
            df.write.partitionBy(split).parquet(run)
            fresh = [unquote(r.folder) for r in self._files([run]).select("folder").distinct().collect()]
        else:
            df.write.parquet(run)
            fresh = [run]
        return self._next_version(name, [p for p in self.parts(name) if p not in gone] + fresh)

    def replace_buckets(self, df: DataFrame, name: str, bucket: Column, numbers: list[int], layer: str, comment: str,
                        properties: dict[str, str]) -> DataFrame:
        """Store ``df`` in place of the buckets ``numbers``, each of which has rows in it; other buckets stay.

        A bucketed table has one part for each bucket with rows; only :meth:`replace_buckets` may change it.
        """
        run = self._new_part(name)
        df.withColumn("bucket", bucket).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(run)
        fresh = [f"{run}/bucket={n}" for n in numbers]
        stay = [p for p in self.parts(name) if bucket_of(p) not in numbers] if self.exists(name) else []
        return self._publish_parts(name, df.schema, stay + fresh, layer, comment, properties)

    def adopt(self, other: Warehouse, name: str, properties: dict[str, str]) -> None:
        """Make ``name`` what it is in another warehouse, with more properties, and take it from there."""
        props = {**other.properties(name), **properties}
        self._publish_parts(name, other.read(name).schema, other.parts(name), props.pop(LAYER_PROPERTY), other.comment(name) or "", props, other.loaded(name))
        parted = other._parted(name)
        self.spark.sql(f"DROP VIEW {other.qualified(name)}")
        self.spark.sql(f"DROP TABLE {parted}")

    def data_files(self, name: str) -> list[str]:
        """Paths of the data files the table currently reads."""
        return self.read(name).inputFiles()

    def metadata(self, names: list[str]) -> DataFrame:
        """One row per table: ``table_name``, ``layer``, ``has_comment``, ``row_count`` (read back)."""
        parts = []
        for n in names:
            layer = self.properties(n).get(LAYER_PROPERTY)
            has_comment = bool((self.comment(n) or "").strip())
            parts.append(self.read(n).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(n).alias("table_name"), F.lit(layer).cast("string").alias("layer"),
                F.lit(has_comment).alias("has_comment"), F.col("row_count")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
