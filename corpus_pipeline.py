"""A training corpus from raw documents: one stage after another, each stored before the next.

1. Documents without a recognisable language go.
2. Of documents with the same text, one stays.
3. Of each group of near duplicates, one stays.
4. Sources are mixed to even weights, so that none dominates.
5. The texts are encoded as token ids.

Every stage takes (spark, docs, folder) and works on all that the stage before it kept. Documents
are told apart by id and text together, so different texts that share an id, or have none, all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.bpe import encode_documents
from gavel.llm.exact import drop_exact_duplicates
from gavel.llm.language import keep_identified
from gavel.llm.mixing import UNLABELLED, mix_documents
from gavel.llm.near import drop_near_duplicates
from gavel.llm.queries import tokenizer_file
from gavel.sources.staging import staged

KEPT_SHARE = 0.9
LEAST_PROBABILITY = 0.5


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text has a language the labelled documents teach, with a probability of at least one half."""
    return keep_identified(docs, LEAST_PROBABILITY)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of those with the same text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Nine tenths of all words, shared evenly among the sources of a language; no document is repeated."""
    keyed = docs.withColumn("__key", F.struct("doc_id", F.xxhash64("text").alias("hash")))
    chosen = mix_documents(keyed, F.lit("text"), {"lang": language_weights(docs)}, share=KEPT_SHARE, max_epochs=1, id_col="__key")
    return keyed.join(chosen.select("__key"), "__key", "left_semi").drop("__key")


def language_weights(docs: DataFrame) -> dict[str, float]:
    """Each language's number of documents, unlabelled ones included: all keep their shares."""
    lang = F.coalesce("lang", F.lit(UNLABELLED)).alias("lang")
    return {r["lang"]: r["count"] for r in docs.groupBy(lang).count().collect()}


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's token ids, packed as little-endian unsigned 32-bit integers."""
    return encode_documents(docs, tokenizer_file())


STAGES = [
    ("language", known_language),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("mixture", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
