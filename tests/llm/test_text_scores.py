from collections import Counter, defaultdict
from math import log, log10, prod

import pytest
from pyspark.sql import functions as F

from gavel.llm.lattice import SETTLED, score_documents, vocabulary_pieces
from gavel.llm.queries import tokenizer_file

# Made-up texts; the last two are not learned from.
TEXTS = ["the cat sat", "the Cat ran", "a hat a hat", None, "", "thé end", "that cat zzq", "the the"]
LEARNED = 6


def ways(word, pieces):
    """All segmentations of a word into pieces."""
    if not word:
        return [[]]
    return [[word[:k], *rest] for k in range(1, len(word) + 1) if word[:k] in pieces for rest in ways(word[k:], pieces)]


def test_document_scores_match_all_segmentations(spark):
    pieces = set(vocabulary_pieces(tokenizer_file()))
    texts = [(t or "").lower().split() for t in TEXTS]
    split = {w: ways((*w.encode()[:-1], w.encode()[-1] + 256), pieces) for t in texts for w in t}
    seen = Counter(w for t in texts[:LEARNED] for w in t)
    p, before = defaultdict(lambda: 1 / len(pieces)), None
    while True:
        used, likelihood = Counter(), 0
        for word in seen:
            chances = [prod(p[x] for x in way) for way in split[word]]
            likelihood += log(sum(chances))
            for way, chance in zip(split[word], chances):
                for x in way:
                    used[x] += chance / sum(chances)
        total = sum(used.values()) + 0.1 * len(pieces)
        p = defaultdict(lambda total=total: 0.1 / total, {x: (n + 0.1) / total for x, n in used.items()})
        if before is not None and likelihood - before <= SETTLED * abs(likelihood):
            break
        before = likelihood

    tokens = sum(seen.values()) + LEARNED
    once, twice = (sum(n == k for n in seen.values()) for k in (1, 2))
    discount = (once + 0.5) / (once + 2 * twice + 1)

    def chance(word):
        left = discount * len(seen) / tokens * sum(prod(p[x] for x in way) for way in split[word])
        return left + max(seen[word] - discount, 0) / tokens

    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string").repartition(3)
    got = {r["doc_id"]: r for r in score_documents(docs, F.col("doc_id") < LEARNED, tokenizer_file()).collect()}
    assert len(got) == len(TEXTS)
    for i, words in enumerate(texts):
        assert got[i]["score"] == pytest.approx(sum(log10(chance(w)) for w in words) + log10(LEARNED / tokens), abs=1e-6)
        assert got[i]["train_tokens"] == tokens and got[i]["n_known"] == 1 + sum(w in seen for w in words)
