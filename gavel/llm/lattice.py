"""Language-model scores of documents from subword lattices.

A word is a lattice of all its segmentations into pieces of an existing tokenizer vocabulary, and
into itself if training saw it. Its probability is the sum over all of them, which a forward
recursion in log space gives. The pieces' scores are learned by expectation-maximisation over
all distinct words: seen words are scored by their own counts, less a discount that is estimated from
how many words occur once and twice, and the pieces share out what the discount leaves, mostly to
unseen words. A document's score is the sum over its words and its end.

Every distinct word is scored once, in the table of word counts. Documents then look up their
words there: the most frequent ones, a fixed number, in a broadcast table, all others by a join.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.llm.bpe import byte_characters
from gavel.sources.staging import staged

FREQUENT_WORDS = 65_536
SETTLED = 0.05  # learning ends when a round raises the log-likelihood by less than this part
HELD_WORDS = 300_000
BASE = np.uint64(0x9E3779B97F4A7C15)
#: A small table over the first bits of hashes tells which strings cannot be a piece, or begin a longer one.
FILTER_BITS = 20
FILTER_SHIFT = np.uint64(64 - FILTER_BITS)
ENDS, GOES_ON = np.uint8(1), np.uint8(2)


def vocabulary_pieces(tokenizer_file: str) -> list[tuple[int, ...]]:
    """The vocabulary as symbol sequences: a byte's code, plus 256 for the byte that ends a word.

    All single symbols are among them, so every word has a segmentation.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = json.load(f)["model"]
    codes, suffix = byte_characters(), model["end_of_word_suffix"]
    pieces = {(s,) for s in range(512)}
    for name in model["vocab"]:
        text = name.removesuffix(suffix)
        symbols = [codes[c] for c in text]
        if text != name:
            symbols[-1] += 256
        pieces.add(tuple(symbols))
    return sorted(pieces)


def _step(h: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    h = (h ^ (symbols.astype(np.uint64) + np.uint64(1))) * BASE
    return h ^ (h >> np.uint64(29))


class Lattice:
    """Pieces with natural-log scores, for many words at a time."""

    def __init__(self, pieces: list[tuple[int, ...]], scores: np.ndarray | None = None):
        self.scores = np.full(len(pieces), -np.log(len(pieces))) if scores is None else scores
        keys = np.zeros(len(pieces), np.uint64)
        sizes = np.array([len(p) for p in pieces])
        self.longest = int(sizes.max())
        self.filter = np.zeros(1 << FILTER_BITS, np.uint8)
        for k in range(self.longest):
            rows = np.flatnonzero(sizes > k)
            keys[rows] = _step(keys[rows], np.array([pieces[r][k] for r in rows]))
            self.filter[keys[rows[sizes[rows] > k + 1]] >> FILTER_SHIFT] |= GOES_ON
        self.filter[keys >> FILTER_SHIFT] |= ENDS
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def arcs(self, words: np.ndarray) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """For words of one length, a row of symbols each: (start, end, rows, pieces), by start."""
        found, symbols = [], np.ascontiguousarray(words.T)
        for start in range(len(symbols)):
            rows, h = np.arange(len(words)), np.zeros(len(words), np.uint64)
            for end in range(start + 1, min(len(symbols), start + self.longest) + 1):
                h = _step(h, symbols[end - 1][rows])
                seen = self.filter[h >> FILTER_SHIFT]
                some = np.flatnonzero(seen & ENDS)
                at = np.minimum(np.searchsorted(self.keys, h[some]), len(self.keys) - 1)
                same = self.keys[at] == h[some]
                if same.any():
                    found.append((start, end, rows[some[same]], self.order[at[same]]))
                on = np.flatnonzero(seen & GOES_ON)
                if not len(on):
                    break
                rows, h = rows[on], h[on]
        return found

    def forward(self, arcs: list, shape: tuple[int, int]) -> np.ndarray:
        """Log of the summed probability of all ways to reach each position; the last row is the words'."""
        alpha = np.full((shape[1] + 1, shape[0]), -np.inf)
        alpha[0] = 0
        for start, end, rows, pieces in arcs:
            alpha[end, rows] = np.logaddexp(alpha[end, rows], alpha[start, rows] + self.scores[pieces])
        return alpha

    def expected(self, words: np.ndarray) -> tuple[np.ndarray, float]:
        """How often each piece is expected in ``words``, and the words' log-likelihood."""
        arcs, total = self.arcs(words), np.zeros(len(self.scores))
        alpha = self.forward(arcs, words.shape)
        beta = np.full_like(alpha, -np.inf)
        beta[-1] = 0
        for start, end, rows, pieces in reversed(arcs):
            through = self.scores[pieces] + beta[end, rows]
            total += np.bincount(pieces, np.exp(alpha[start, rows] + through - alpha[-1, rows]), len(total))
            beta[start, rows] = np.logaddexp(beta[start, rows], through)
        return total, float(alpha[-1].sum())


def by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions, symbol rows) of the words of each length, some thousand at a time."""
    sizes = np.array([len(w) for w in words])
    order = np.argsort(sizes, kind="stable")
    cuts = np.flatnonzero(np.diff(sizes[order])) + 1
    for part in np.split(order, cuts) if len(order) else []:
        length = int(sizes[part[0]])
        step = max(1, min(20_000, 2_000_000 // length))
        for i in range(0, len(part), step):
            some = part[i:i + step]
            symbols = np.frombuffer(b"".join(words[k] for k in some), np.uint8).reshape(len(some), length).astype(np.int32)
            symbols[:, -1] += 256
            yield some, symbols


def _words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode().lower().split()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n): occurrences in training texts; 0 for words seen only in others."""
    seen: tuple[Counter, set] = (Counter(), set())

    def rows() -> pa.RecordBatch:
        counts, others = seen
        words = [*counts, *(w for w in others if w not in counts)]
        n = [*counts.values(), *[0] * (len(words) - len(counts))]
        counts.clear(), others.clear()
        return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(n, pa.int64())], ["word", "n"])

    for batch in batches:
        for text, learn in zip(batch.column(0), batch.column(1).to_pylist()):
            (seen[0] if learn else seen[1]).update(_words(text.as_py()))
            if len(seen[0]) + len(seen[1]) >= HELD_WORDS:
                yield rows()
    yield rows()


def learn_scores(words: DataFrame, pieces: list[tuple[int, ...]], settled: float = SETTLED) -> np.ndarray:
    """Piece scores by expectation-maximisation over all seen ``words`` (word, n), each counting once."""
    context, scores, before = words.sparkSession.sparkContext, None, -np.inf
    while True:
        shared = context.broadcast((pieces, scores))

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            lattice = Lattice(*shared.value)
            total = np.zeros(len(lattice.scores) + 1)  # the last one is the log-likelihood
            for batch in batches:
                for _, symbols in by_length(batch.column(0).to_pylist()):
                    counts, likelihood = lattice.expected(symbols)
                    total += np.append(counts, likelihood)
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(total[at])], ["piece", "n"])

        total = np.append(np.full(len(pieces), 0.1), 0)  # a little for pieces that are never used
        for piece, n in words.where("n > 0").mapInArrow(expect, "piece int, n double").groupBy("piece").agg(F.sum("n")).collect():
            total[piece] += n
        scores, likelihood = np.log(total[:-1] / total[:-1].sum()), total[-1]
        if likelihood - before <= settled * abs(likelihood):
            return scores
        before = likelihood


def score_documents(docs: DataFrame, learn_from: Column, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of all whole texts under a model learned from those where ``learn_from`` holds.

    Tokens are the words between ASCII white space, A-Z in lower case, and one end per text; a NULL
    text has only its end. Returns ``id_col``, ``n_tokens``, ``n_known`` (tokens that training saw),
    ``train_tokens``, ``base_score`` (add-one unigram probabilities of whole words) and ``score``
    (the lattice model), one row per row of ``docs``. Other columns are not read.
    """
    spark = docs.sparkSession
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(learn_from, F.lit(False)).alias("learn"))
    words = staged(named.select("text", "learn").mapInArrow(_count_words, "word binary, n bigint")
                   .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    ends = named.where("learn").count()
    in_words, distinct, once, twice = words.agg(F.coalesce(F.sum("n"), F.lit(0)), *(F.count_if(c) for c in (F.col("n") > 0, F.col("n") == 1, F.col("n") == 2))).first()
    tokens, kinds = in_words + ends, distinct + (ends > 0)
    pieces = vocabulary_pieces(tokenizer_file)
    scores = learn_scores(words, pieces)
    model = spark.sparkContext.broadcast((pieces, scores))
    discount = (once + 0.5) / (once + 2 * twice + 1)
    spare = discount * distinct / tokens if distinct else 1.0  # what seen words leave to all segmentations

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(*model.value)
        for batch in batches:
            n = batch.column(1).to_numpy()
            logs = np.zeros(len(n))
            for rows, symbols in by_length(batch.column(0).to_pylist()):
                logs[rows] = lattice.forward(lattice.arcs(symbols), symbols.shape)[-1]
            whole = np.log(np.maximum(n - discount, 1e-300) / max(tokens, 1))
            logs = np.where(n > 0, np.logaddexp(whole, logs + np.log(spare)), logs + np.log(spare)) / np.log(10)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(logs)], ["word", "n", "log"])

    scored = staged(words.mapInArrow(score, "word binary, n bigint, log double"), "word-scores")
    frequent = spark.sparkContext.broadcast({bytes(w): (n, s) for w, n, s in scored.where("n > 0").orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect()})
    end = (log10(ends + 1), log10(max(ends, 0.5) / max(tokens, 1)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per text one row for its frequent words and its end, and one for each other word."""
        known = frequent.value
        for batch in batches:
            ids, words, times, sums = [], [], [], []
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts = Counter(_words(text.as_py()))
                n, base, log = 1, end[0], end[1]
                for word, k in counts.items():
                    if word in known:
                        c, s = known[word]
                        n, base, log = n + k, base + k * log10(c + 1), log + k * s
                    else:
                        ids.append(i)
                        words.append(word)
                        times.append(k)
                        sums.append(None)
                ids.append(i)
                words.append(b" %d" % len(ids))  # holds a space, so it is no word
                times.append(n)
                sums.append({"known": n - (ends == 0), "base": base, "log": log})
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.column(0).type), pa.array(words, pa.binary()), pa.array(times, pa.int64()),
                                              pa.array(sums, pa.struct([("known", pa.int64()), ("base", pa.float64()), ("log", pa.float64())]))],
                                             ["id", "word", "times", "sums"])

    # A text's rows have its id and hash. Equal rows add up and are told apart again at the end.
    kind = docs.schema[id_col].dataType.simpleString()
    used = named.select(F.struct("id", F.xxhash64("text").alias("mark")).alias("id"), "text").mapInArrow(look_up, f"id struct<id: {kind}, mark: bigint>, word binary, times bigint, sums struct<known: bigint, base: double, log: double>")
    c = F.coalesce("n", F.lit(0))
    return (used.join(scored, "word", "left").groupBy("id")
            .agg(F.count("sums").alias("copies"), F.sum("times").alias("n_tokens"),
                 F.sum(F.coalesce("sums.known", F.when(c > 0, F.col("times")), F.lit(0))).alias("n_known"),
                 F.sum(F.coalesce("sums.base", F.col("times") * F.log10(c + 1))).alias("counts"),
                 F.sum(F.coalesce("sums.log", F.col("times") * F.col("log"))).alias("score"))
            .withColumns({c: F.col(c) / F.col("copies") for c in ("counts", "score")} | {c: F.expr(f"{c} div copies") for c in ("n_tokens", "n_known")})
            .select(F.col("id.id").alias(id_col), F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")).alias("copy"), "n_tokens", "n_known", "counts", "score")
            .select(id_col, "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"),
                    (F.col("counts") - F.col("n_tokens") * log10(tokens + kinds + 1)).alias("base_score"), "score"))
