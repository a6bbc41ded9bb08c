"""Jobs over a folder of corpus tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.bpe import decode_documents, encode_documents
from gavel.llm.chat import rotate_perspectives
from gavel.llm.codes import encode_vectors, learn_codebooks
from gavel.llm.exact import exact_duplicates
from gavel.llm.language import identify_languages
from gavel.llm.lattice import score_documents
from gavel.llm.licenses import find_licenses
from gavel.llm.mixing import count_words, mix_documents
from gavel.llm.near import near_duplicates
from gavel.llm.passages import remove_repeated_passages
from gavel.llm.sharding import shard_documents
from gavel.llm.vectors import link_vectors
from gavel.sources.staging import staged

LONG_DOCUMENT_WORDS = 1000
MIXTURE = {"domain": {"long": 1, "short": 1}, "lang": {"en": 4, "de": 2, "fr": 2, "es": 2}}
SHARDS = 40


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    """The word-level BPE tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    encoded = encode_documents(_table(spark, folder, "documents"), tokenizer_file())
    hashed = encoded.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), "tokens")
    return (decode_documents(hashed, tokenizer_file())
            .select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Documents chosen so that long and short texts, languages and sources reach their target weights."""
    docs = _table(spark, folder, "documents")
    domain = F.when(count_words(F.col("text")) >= LONG_DOCUMENT_WORDS, "long").otherwise("short")
    return mix_documents(docs, domain, MIXTURE)


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of the documents with the same text stays."""
    return exact_duplicates(_table(spark, folder, "documents"))


def format_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered from each participant's side."""
    return rotate_perspectives(_table(spark, folder, "conversations"))


def shard_by_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place in it, with shards of nearly equal bytes."""
    return (shard_documents(_table(spark, folder, "documents"), SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the group of near duplicates it belongs to."""
    return near_duplicates(_table(spark, folder, "documents"))


def _part_of(parts: int) -> Column:
    """The part from 0 that a document's id puts it in."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def predict_language(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled documents."""
    docs = _table(spark, folder, "documents")
    found = identify_languages(docs, _part_of(4) != 2)
    return found.select("doc_id", (_part_of(4) == 2).alias("held_out"), "lang_pred", "score")


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability, learned from six sevenths of the documents."""
    docs = _table(spark, folder, "documents")
    return score_documents(docs, _part_of(7) != 2, tokenizer_file()).withColumn("held_out", _part_of(7) == 2)


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one already has."""
    cut = remove_repeated_passages(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every embedding, its links to near copies and the group they form."""
    return link_vectors(_table(spark, folder, "embeddings"))


def compress_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's code of 16 entries, with the squared error of its own and of all with its label."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "label", "embedding")
    books = learn_codebooks(vectors)
    coded = staged(encode_vectors(vectors, books), "vector-codes")
    by_label = coded.groupBy(F.struct("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.struct("label") == F.col("same"))
            .select("vec_id", "code", "error", "label_error", F.lit(books.digest() if books else None).cast("string").alias("codebooks_sha256")))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's license names and notices."""
    found = find_licenses(_table(spark, folder, "documents"))
    names = F.filter("found", lambda x: x.literal)
    starts = F.transform(names, lambda x: x.first_word)

    def labels(some: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(some, lambda x: x.label))), ",")

    share = F.array_max(F.transform("found", lambda x: x.share))
    return found.select("doc_id", "n_words", F.size(names).cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(names).alias("base_labels"), labels(F.col("found")).alias("labels"),
                        F.coalesce(share, F.lit(0.0)).alias("score"))
