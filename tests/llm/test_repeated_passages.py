"""Repeated passages: very common ones, and different texts that share an id. All texts are made up for the test."""

import random

from gavel.llm import passages
from gavel.llm.passages import remove_repeated_passages


def plain_removal(rows):
    """For each row, how many of its bytes lie in 50 bytes that also start in a row with a smaller id."""
    first = {}
    for i, text in rows:
        for k in range(len(text) - 49):
            s = text[k:k + 50]
            first[s] = min(first.get(s, i), i)
    out = []
    for i, text in rows:
        gone = set()
        for k in range(len(text) - 49):
            if first[text[k:k + 50]] < i:
                gone.update(range(k, k + 50))
        out.append((i, len(text), len(gone)))
    return sorted(out)


def removal(spark, rows):
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"))
    return sorted((r.doc_id, r.n_bytes, r.n_removed) for r in got.collect())


def test_a_passage_in_thousands_of_documents(spark, monkeypatch):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(400)]
    some = lambda n: " ".join(rng.choices(words, k=n))
    shared, other = some(60), some(25)
    rows = [(i, f"{some(3)} {shared[rng.choice([0, 0, 40]):]} {some(2)}{other if i % 3 else ''} {some(12)}") for i in range(2500)]
    monkeypatch.setattr(passages, "RANGE_BYTES", 20_000)  # so that the passage is spread over many ranges
    assert removal(spark, rows) == plain_removal(rows)


def test_texts_with_one_id_keep_what_is_their_own(spark):
    rng = random.Random(6)
    some = lambda: "".join(rng.choices("abcdefghij ", k=140))
    a, b, c = some(), some(), some()
    rows = [(1, a), (5, b + c), (5, a + c), (5, b), (7, c), (9, b), (9, b)]
    assert removal(spark, rows) == plain_removal(rows)
