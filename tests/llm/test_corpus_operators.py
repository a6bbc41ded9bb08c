"""Corpus operators against plain implementations, on small rows made up for the tests."""

import hashlib
import re
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gavel.llm.bpe import WordBpe, decode_documents, encode_documents
from gavel.llm.chat import rotate_perspectives
from gavel.llm.components import connected_components
from gavel.llm.exact import directory, drop_exact_duplicates, equal_texts, exact_duplicates, plan_directory
from gavel.llm.language import identify_languages
from gavel.llm.lattice import Lattice, score_documents, vocabulary_pieces
from gavel.llm.mixing import mix_documents
from gavel.llm.near import bitmap, near_duplicates
from gavel.llm.passages import remove_repeated_passages
from gavel.llm.queries import tokenizer_file
from gavel.llm.sharding import GroupEnds, shard_documents, smallest_capacity
from gavel.llm.vectors import link_vectors

# Made-up texts: NULL, empty, blank, a tie, copies that differ in white space, one very long text.
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma".split()
TEXTS = [None, "", " \t\n", "one two", "one  two", "ONE two", "don't stop — ΑΣ İ 12½ <|endoftext|>",
         " ".join(np.random.default_rng(1).choice(WORDS, 90)), "x" * 3000, " ".join(np.random.default_rng(2).choice(WORDS, 20_000))]
TEXTS += [TEXTS[7] + " end", "start " + TEXTS[7], TEXTS[7], TEXTS[9][500:900]]
ROWS = [(i, t, ["en", "de", None][i % 3], f"s{i % 2}", 1) for i, t in enumerate(TEXTS)]
SCHEMA = "doc_id bigint, text string, lang string, source string, n bigint"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_encoding_matches_the_tokenizers_library(docs, nothing):
    library = Tokenizer.from_file(tokenizer_file())
    encoded = encode_documents(docs, tokenizer_file())
    got, back = by_id(encoded), by_id(decode_documents(encoded, tokenizer_file()))
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i]["tokens"], "<u4").tolist() == ids and got[i]["n_tokens"] == len(ids)
        assert back[i]["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert encode_documents(nothing, tokenizer_file()).count() == 0


def test_every_token_encodes_like_the_library():
    bpe, library = WordBpe(open(tokenizer_file()).read()), Tokenizer.from_file(tokenizer_file())
    letters = np.random.default_rng(3)
    words = ["".join(letters.choice(list("thinoersatdl"), n)) for n in letters.integers(1, 40, 2000)]
    assert all(bpe.encode_word(w) == library.encode(w, add_special_tokens=False).ids for w in words)


def test_lattice_sums_over_all_segmentations():
    pieces = [(97,), (98,), (97, 98), (98 + 256,), (98, 98 + 256), (97, 98, 98 + 256)]
    p = np.array([0.3, 0.2, 0.1, 0.2, 0.15, 0.05])
    lattice = Lattice(pieces, np.log(p))
    word = np.array([[97, 98, 98 + 256]])
    want = 0.3 * 0.2 * 0.2 + 0.1 * 0.2 + 0.3 * 0.15 + 0.05
    assert np.isclose(np.exp(lattice.forward(lattice.arcs(word), word.shape)[-1, 0]), want)
    expected, likelihood = lattice.expected(np.repeat(word, 2, axis=0))
    assert np.isclose(likelihood, 2 * np.log(want))
    assert np.isclose(expected[5], 2 * 0.05 / want) and np.isclose(expected[2], 2 * 0.1 * 0.2 / want)


def test_every_vocabulary_entry_is_a_piece():
    longest = max((name.removesuffix("</w>") for name in Tokenizer.from_file(tokenizer_file()).get_vocab()), key=len)
    assert max(map(len, vocabulary_pieces(tokenizer_file()))) == len(longest)


def test_scores_count_words_and_ends(docs, nothing):
    got = by_id(score_documents(docs, F.col("doc_id") != 5, tokenizer_file()))
    seen = [w for i, t in enumerate(TEXTS) if i != 5 for w in [*(t or "").encode().lower().split(), None]]
    for i, text in enumerate(TEXTS):
        tokens = [*(text or "").encode().lower().split(), None]
        base = sum(np.log10((seen.count(t) + 1) / (len(seen) + len(set(seen)) + 1)) for t in tokens[:200])
        assert got[i]["n_tokens"] == len(tokens) and got[i]["train_tokens"] == len(seen) and got[i]["score"] < 0
        assert len(tokens) > 200 or np.isclose(got[i]["base_score"], base)
    assert score_documents(nothing, F.lit(True), tokenizer_file()).count() == 0


def test_languages_of_held_out_texts(spark, nothing):
    letters = {"en": "thinoersa", "de": "üßchwzkeu"}
    rows = [(i, " ".join("".join(np.random.default_rng(i * 50 + k).choice(list(letters[lang]), 5)) for k in range(30)), lang, "s", 1)
            for i in range(80) for lang in [("en", "de")[i % 2]]]
    odd = [(100, None, "en", "s", 1), (101, "12 34 !", "de", "s", 1), (102, "", None, "s", 1)]
    got = by_id(identify_languages(spark.createDataFrame(rows + odd, SCHEMA), F.col("doc_id") % 4 != 2))
    assert all(got[i]["lang_pred"] == lang for i, _, lang, _, _ in rows)
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (100, 101, 102))
    assert identify_languages(nothing, F.lit(True)).count() == 0


def test_vector_links_match_all_pairs(spark):
    r = np.random.default_rng(4)
    centres = r.normal(size=(40, 20))
    rows = [(i, (centres[i % 40] + r.normal(size=20) * 0.1 * (i % 3)).tolist()) for i in range(600)]
    rows += [(900, None), (901, [0.0] * 20), (902, [1.0, None] + [0.0] * 18), (903, [float("nan")] * 20), (904, rows[5][1]), (905, [2 * x for x in rows[5][1]])]
    x = np.array([v if v and None not in v and np.isfinite(v).all() else [0] * 20 for _, v in rows])
    x = x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, False)
    group = np.arange(len(rows))
    for _ in rows:
        group = np.minimum(group, np.where(linked, group, len(rows)).min(axis=1))
    got = by_id(link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")), "vec_id")
    for k, (i, _) in enumerate(rows):
        assert got[i]["n_links"] == linked[k].sum() and got[i]["component_id"] == rows[group[k]][0]
    assert link_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0


def test_mixture_reaches_its_budget(spark, nothing):
    rows = [(i, "w " * 10, "en" if i < 90 else "de", "s" if i % 2 else "t", 1) for i in range(100)]
    mixed = mix_documents(spark.createDataFrame(rows, SCHEMA), F.lit("web"), {"lang": {"en": 1, "de": 1}}, share=0.5, max_epochs=3).collect()
    words = {lang: sum(r["n_words"] for r in mixed if r["lang"] == lang) for lang in ("en", "de")}
    assert words == {"en": 250, "de": 250} or words == {"en": 240, "de": 240}  # 25 readings of ten words, whole ones only
    assert max(r["epoch"] for r in mixed) == 3 and len({(r["doc_id"], r["epoch"]) for r in mixed}) == len(mixed)
    assert mix_documents(nothing, F.lit("web"), {}).count() == 0


def test_mixture_passes_over_documents_that_do_not_fit(spark):
    rows = [(i, "w " * (50 if i % 3 == 0 else 5), "en", "s", 1) for i in range(150)]
    mixed = mix_documents(spark.createDataFrame(rows, SCHEMA), F.lit("web"), {}, share=0.1).collect()
    assert sum(r["n_words"] for r in mixed) == 300 and len({r["doc_id"] for r in mixed}) == len(mixed)


def test_exact_duplicates(docs, nothing):
    got = by_id(exact_duplicates(docs))
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in TEXTS]
    for i, text in enumerate(normal):
        same = [k for k, other in enumerate(normal) if other == text]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (min(same), len(same), i == min(same))
        assert got[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert drop_exact_duplicates(docs.unionByName(docs)).count() == len(set(normal))
    assert exact_duplicates(nothing).count() == 0


def test_directory_splits_only_full_buckets():
    assert directory({0: 5, 1: 5, 6: 1}, 3, 4) == [(0, 0), (1, 1), (2, 2), (3, 2), (4, 4), (5, 4), (6, 4), (7, 4)]


def test_directory_doubles_until_keys_part(spark):
    # The first two keys agree in their first five bits, the third is far from both.
    keys = spark.createDataFrame([(0, 60), (1 << 58, 60), (1 << 62, 10)], "key bigint, load bigint")
    bits, slots = plan_directory(keys, 130, 100)
    assert bits >= 6 and len({dict(slots)[k >> (64 - bits)] for k in (0, 1 << 58)}) == 2


def test_small_buckets_and_divided_keys_give_the_same_groups(spark):
    texts = ["copy" * 20] * 300 + [f"text {i % 70}" for i in range(200)] + ["long " * 2000, "", ""]
    docs = spark.createDataFrame([(i if i % 50 else None, t) for i, t in enumerate(texts)], "id int, text string")
    want = {}
    for i, t in enumerate(texts):
        want.setdefault(t, []).append(i if i % 50 else None)
    for size in (200, 1 << 20):
        got = equal_texts(docs, "id", F.col("text"), {"length": F.length("text")}, bucket_bytes=size).collect()
        assert len(got) == len(texts)
        for r in got:
            group = next(g for t, g in want.items() if hashlib.sha256(t.encode()).hexdigest() == r["digest"])
            assert r["id"] in group and r["group_size"] == len(group)
            assert r["keep_id"] == min((i for i in group if i is not None), default=None)


def test_perspectives(spark):
    # Made-up turns: three speakers, a system prompt, a speaker and a turn number missing.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 3, None, "psst"), (1, None, "ann", "Bye"), (2, 0, None, "alone")]
    got = rotate_perspectives(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).orderBy("position").collect()
    ann = [r for r in got if r["perspective"] == "ann"]
    assert {r["perspective"] for r in got} == {"ann", "bob"} and len(got) == 10
    assert "".join(r["segment"] for r in ann) == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n<|im_start|>user name=bob\n<|im_end|>\n"
                                                  "<|im_start|>user name=unknown\npsst<|im_end|>\n<|im_start|>assistant\nBye<|im_end|>\n")
    assert [r["segment"][r["mask_start"]:r["mask_end"]] for r in ann if r["mask_start"] is not None] == ["Hi<|im_end|>", "Bye<|im_end|>"]


def test_shards(docs, nothing):
    rows = shard_documents(docs, 4).collect()
    where = {r["doc_id"]: r["shard"] for r in rows}
    assert where[7] == where[12] and where[0] == where[1]
    for shard in range(4):
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    assert shard_documents(nothing, 4).count() == 0


def test_smallest_capacity():
    for seed in range(30):
        sizes = np.random.default_rng(seed).integers(1, 60, 25)
        known = GroupEnds([(int(e), k + 1, 1) for k, e in enumerate(np.cumsum(sizes))])

        def fits(capacity):
            shards, left = 0, 0
            for s in sizes:
                if s > capacity:
                    return False
                if s > left:
                    shards, left = shards + 1, capacity
                left -= s
            return shards <= 5
        assert smallest_capacity(known, 5) == next(c for c in range(1, 2000) if fits(c))


def test_repeated_passages(docs, nothing):
    got, seen = by_id(remove_repeated_passages(docs)), set()
    for i, text in enumerate(TEXTS):
        raw = (text or "").encode()
        strings = [raw[k:k + 50] for k in range(len(raw) - 49)]
        gone = bytearray(len(raw))
        for k, s in enumerate(strings):
            if s in seen:
                gone[k:k + 50] = b"\1" * 50
        seen.update(strings)
        kept = bytes(c for c, g in zip(raw, gone) if not g)
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["kept"]) == (len(raw), sum(gone), kept)
    assert remove_repeated_passages(nothing).count() == 0


def test_near_duplicates(docs, nothing):
    sets = []
    for text in TEXTS:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for _ in sets:
        for a in group[:]:
            for b in range(len(sets)):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = by_id(near_duplicates(docs))
    assert [(got[i]["n_shingles"], got[i]["component_id"]) for i in range(len(sets))] == [(len(s), g) for s, g in zip(sets, group)]
    assert near_duplicates(nothing).count() == 0


def test_components(spark):
    edges = [(5, 9), (9, 2), (7, 7), (20, 21), (21, 22), (22, 23), (None, 3), (2, 5)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert {k: v for k, v in got.items() if k != v} == {5: 2, 9: 2, 21: 20, 22: 20, 23: 20}


def test_bitmaps_never_overstate_a_difference():
    random = np.random.default_rng(5)
    pool = random.integers(0, 1 << 63, 600, dtype=np.uint64)
    for size in (1, 40, 500):
        a, b = (np.unique(random.choice(pool, size)) for _ in range(2))
        bits = sum(int(x).bit_count() for x in bitmap(a) ^ bitmap(b))
        assert bits <= len(np.setxor1d(a, b)) and not (bitmap(a) ^ bitmap(a.copy())).any()


def test_near_duplicates_in_a_chain(spark):
    """Made-up texts, each like its neighbours only: most are too far from the smallest document to be linked with it."""
    words = [f"w{k}" for k in range(200)]
    rows = [(k, " ".join(words[6 * k:6 * k + 120])) for k in range(12)]
    sets = {k: {tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for k, t in rows}
    assert all(100 * len(sets[k] & sets[k + 1]) >= 75 * len(sets[k] | sets[k + 1]) for k in range(11))
    got = by_id(near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert {r["component_id"] for r in got.values()} == {0}


def test_tokenizer_remembers_a_bounded_amount_of_words():
    bpe = WordBpe(open(tokenizer_file()).read())
    for i in range(500_000):
        bpe._remember(f"word{i}", b"%d" % i)
    assert sys.getsizeof(bpe.words) + sum(sys.getsizeof(w) + sys.getsizeof(ids) for w, ids in bpe.words.items()) < 50_000_000
