"""License scans, vector codes and conversation repair against plain versions on small rows made up for these tests."""

import hashlib
import itertools
import math
import random
import re

import pytest

from gavel.llm import repair
from gavel.llm.codes import encode_vectors, learn_codebooks
from gavel.llm.licenses import NAMES, find_licenses
from gavel.llm.repair import conversation_digests, repair_conversations


def plain_names(text):
    words = [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    found = [(i, label) for label, phrases in NAMES.items() for p in phrases
             for i in range(len(words)) if words[i:i + len(p.split())] == p.split()]
    return len(words), sorted(found)


def test_licenses_are_found_word_for_word(spark):
    some = ["MIT", "license", "License:", "general", "public", "apache", "é", "GENERAL", "mit-license", "x"]
    rng = random.Random(3)
    texts = [" ".join(rng.choices(some, k=rng.randrange(40))) for _ in range(150)]
    texts += [None, "", "...", "mit", "mit license " * 2000, "mit\x00license", "MİT license", texts[0], texts[0]]
    rows = [(n % 140 if n % 9 else None, t, "c", 1) for n, t in enumerate(texts)]
    got = find_licenses(spark.createDataFrame(rows, "doc_id int, text string, found string, pair int")).collect()
    want = sorted(((r[0], *plain_names(r[1])) for r in rows), key=str)
    assert sorted(((r.doc_id, r.n_words, [(f.first_word, f.label) for f in r.found if f.literal]) for r in got), key=str) == want


def test_notices_may_miss_or_gain_words(spark):
    notice = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
              "provided that the following conditions are met")
    texts = [notice, notice.replace("binary ", ""), notice.replace("are permitted", "are hereby permitted"), notice[:60],
             "so " * 50 + notice, " ".join(reversed(notice.split())), "Licensed under the Apache License, Version 2.0", "Licensed under CC BY-NC 4.0"]
    got = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    found = {r.doc_id: [(f.label, f.first_word) for f in r.found if not f.literal] for r in got}
    assert found == {0: [("bsd", 0)], 1: [("bsd", 0)], 2: [("bsd", 0)], 3: [], 4: [("bsd", 50)], 5: [], 6: [("apache-2.0", 0)], 7: [("cc-by-nc", 0)]}
    assert find_licenses(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def plain_codes(rows, parts, entries, rounds):
    kept = sorted((i, v) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = {i: [[math.floor(256 * x) for x in v[p * width:(p + 1) * width]] for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    near = lambda p, part: min(range(len(books[p])), key=lambda e: (far(part, books[p][e]), e))
    for _ in range(rounds):
        owners = [{} for _ in books]
        for parts_of in cut.values():
            for p, part in enumerate(parts_of):
                owners[p].setdefault(near(p, part), []).append(part)
        books = [[[sum(c) // len(own[e]) for c in zip(*own[e])] if e in own else entry for e, entry in enumerate(book)] for own, book in zip(owners, books)]
    return books, {i: ("".join(f"{near(p, x):02x}" for p, x in enumerate(v)), sum(far(x, books[p][near(p, x)]) for p, x in enumerate(v))) for i, v in cut.items()}


@pytest.mark.parametrize("rounds", [1, 2, 4])
def test_vector_codes_equal_a_plain_version(spark, rounds):
    rng = random.Random(rounds)
    rows = [(i, [rng.choice([-1.5, -0.25, 0.1, rng.gauss(0, 1)]) for _ in range(8)]) for i in range(300)]
    rows += [(i, rows[3][1]) for i in range(300, 500)]
    rows += [(500, None), (501, [math.nan] * 8), (502, [None] * 8), (503, [math.inf] * 8), (504, [0.0] * 8)]
    rng.shuffle(rows)
    df = spark.createDataFrame([(*r, "c", 7) for r in rows], "vec_id int, embedding array<double>, code string, position int")
    books = learn_codebooks(df, parts=4, entries=6, rounds=rounds)
    want_books, want = plain_codes(rows, 4, 6, rounds)
    assert books.entries.tolist() == want_books
    assert {r.vec_id: (r.code, r.error) for r in encode_vectors(df, books).collect()} == want


def test_vector_codes_of_odd_tables(spark):
    kind = "vec_id int, embedding array<double>"
    for rows in ([], [(1, None)]):
        df = spark.createDataFrame(rows, kind)
        assert learn_codebooks(df) is None and encode_vectors(df, None).count() == 0
    df = spark.createDataFrame([(1, [0.5, 1.0, 2.0]), (1, [0.5, 1.0, 2.0]), (2, [1.0]), (None, [0.0, 0.0, 0.0])], kind)
    books = learn_codebooks(df, parts=2, entries=2)
    assert sorted(((r.vec_id, r.code) for r in encode_vectors(df, books).collect()), key=str) == [(1, "0101"), (1, "0101"), (None, "0000")]


def faults_of(turns):
    seen, out = set(), []
    for role, text in turns:
        text = " " if text is None else text
        bare = text.rstrip(" \t\n\v\f\r")
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def plain_repair(turns):
    """The least (cost, audit, repaired turns) over all edits, tried one by one."""
    faults, best = faults_of(turns), []

    def go(i, state, cost, audit, out, inserts):
        if best and cost > best[0][0]:
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", state):
            best[:] = [min([*best, (cost, audit, out)])]
        if inserts < 2:
            for role in ("user", "assistant"):
                if re.fullmatch("s?(ua)*u?", state + role[0]):
                    go(i, state + role[0], cost + 3, audit + "I", [*out, f"{role}:"], inserts + 1)
        if i < len(turns):
            role, text = turns[i]
            go(i + 1, state, cost + 4, audit + "D", out, 0)
            if faults[i] in (None, "truncated"):
                more = 3 * (faults[i] == "truncated")
                for edit, new, price in [("K", role, 0), ("R", "user", 3), ("R", "assistant", 3)]:
                    if re.fullmatch("s?(ua)*u?", state + new[:1]) and new:
                        go(i + 1, state + new[0], cost + price + more, audit + edit, [*out, f"{new}:{text}"], 0)

    go(0, "", 0, "", [], 0)
    return best[0]


@pytest.mark.parametrize("piece", [256, 2])
def test_repairs_equal_the_best_of_all_edits(spark, monkeypatch, piece):
    monkeypatch.setattr(repair, "PIECE", piece)
    rng = random.Random(piece)
    talks = {c: [(rng.choice(["user", "assistant", "system", "user", "assistant", "tool", ""]), rng.choice(["a.", "b!", "c?", "d", " ", "", "e.\n", "f x"]))
                 for _ in range(rng.randrange(1, 7))] for c in range(60)}
    talks[None] = [("user", "Hi.")]
    rows = [(c, 2 * n, role, text, "x") for c, talk in talks.items() for n, (role, text) in enumerate(talk)]
    found = repair_conversations(spark.createDataFrame(rows, "conv_id int, turn long, role string, text string, number string"))
    digests = {r.conv_id: r.sha256 for r in conversation_digests(found.turns).collect()}
    reports = {r.conv_id: r for r in found.reports.collect()}
    assert reports.keys() == talks.keys()
    for c, talk in talks.items():
        cost, audit, out = plain_repair(talk)
        faults, initials = faults_of(talk), [r[:1] for r, _ in talk]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
        r = reports[c]
        assert (r.cost, r.audit, r.illegal, r.gaps) == (cost, audit, illegal, len(talk) - 1), talk
        assert [r.blank, r.duplicate, r.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert digests.get(c) == (hashlib.sha256("\n".join(out).encode()).hexdigest() if out else None)


def test_repair_of_odd_rows(spark):
    kind = "conv_id int, turn long, role string, text string"
    assert repair_conversations(spark.createDataFrame([], kind)).reports.count() == 0
    rows = [(1, None, None, None), (1, 5, "user", "Hi."), (1, 5, "user", "Hi."), (1, 6, "assistant", "Yes. " * 50_000)]
    found = repair_conversations(spark.createDataFrame(rows, kind))
    assert tuple(found.reports.first()) == (1, 0, 1, 1, 0, 2, 8, "DKDK")
    assert [(r.role, len(r.text)) for r in found.turns.orderBy("place").collect()] == [("user", 3), ("assistant", 250_000)]
