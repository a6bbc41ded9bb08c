"""Byte-pair encoding and decoding with the vocabulary and merges of a tokenizer file.

Encoding walks through a word from left to right. An Aho-Corasick automaton gives the longest
token that starts at each position. A token is taken if the merge rules would leave it and the
token before it apart; a table keeps these answers. If they would not, the next shorter token is
tried, and if none is left the walk steps back and never returns to that position. This gives the
same tokens as applying the merges one by one, in time proportional to the word. Decoding copies
the tokens' text out of one block of bytes through a table of offsets.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType
from tokenizers import Tokenizer

#: What a Python worker remembers; with several workers on a machine, about 100 MB for each of them.
CACHED_WORDS = 200_000
CACHED_PAIRS = 200_000
PAIR_BITS = 20
LONGEST_CACHED = 64
BATCH_BYTES = 8 << 20
#: str.split() also splits at these, which are no white space in Unicode.
CONTROL_SEPARATORS = re.compile("[\x1c-\x1f]")
#: Beyond these characters, Unicode versions differ in what is a letter; the tokenizer file's own rules then decide.
RARE = re.compile("[^\0-\u024f]")
WHITE_SPACE = regex.compile(r"\s+")


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, and that byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


class TokenTexts:
    """The texts of a tokenizer's tokens, which is all that decoding needs. ``spec`` is a parsed tokenizer JSON file."""

    def __init__(self, spec: dict):
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        entries = spec["model"]["vocab"] | self.special
        texts = [b""] * (max(entries.values()) + 1)
        for name, i in entries.items():
            texts[i] = name.encode() + b" "  # the space that decoding puts between tokens
        self.block = np.frombuffer(b"".join(texts), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])

    def decode(self, packed: bytes) -> str:
        """The tokens' texts, separated by single spaces."""
        out, ids = [], np.frombuffer(packed, "<u4")
        for i in range(0, len(ids), 1 << 18):
            part = ids[i:i + (1 << 18)]
            starts = self.offsets[part]
            lengths = self.offsets[part + 1] - starts
            ends = np.cumsum(lengths)
            out.append(self.block[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])].tobytes())
        return b"".join(out)[:-1].decode()


class WordBpe(TokenTexts):
    """A byte-level BPE tokenizer whose words end in a marked symbol and never hold white space.

    ``definition`` is the text of a tokenizer JSON file with NFC and lower-casing as its
    normalisers, one split pattern, and an end-of-word suffix. Its special tokens are
    recognised in texts.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        super().__init__(spec)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        library = Tokenizer.from_str(definition)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._read_merges(model)
        self.words: dict[str, bytes] = {}
        self.apart: dict[int, bool] = {}

    def _read_merges(self, model: dict) -> None:
        """Number symbols first and merged tokens by merge rank; keep each token's parts and symbols.

        A symbol is one character: the byte's code, plus 256 if it ends the word.
        """
        to_byte, vocab = byte_characters(), model["vocab"]
        number: dict[str, int] = {}
        self.text: list[str] = []
        self.ids: list[int] = []
        for end in (0, 1):
            for char, byte in to_byte.items():
                name = char + self.suffix * end
                if name in vocab:
                    number[name] = len(self.text)
                    self.text.append(chr(byte + 256 * end))
                    self.ids.append(vocab[name])
        self.symbols = len(self.text)
        self.parts: list[tuple[int, int]] = [(-1, -1)] * self.symbols
        self.merged: dict[tuple[int, int], int] = {}
        for left, right in model["merges"]:
            pair = (number[left], number[right])
            number[left + right] = self.merged[pair] = len(self.text)
            self.text.append(self.text[pair[0]] + self.text[pair[1]])
            self.ids.append(vocab[left + right])
            self.parts.append(pair)

        # Only tokens that their own text encodes to can ever appear.
        usable = [True] * self.symbols
        for token, (left, right) in enumerate(self.parts[self.symbols:], self.symbols):
            usable.append(usable[left] and usable[right] and self._stay_apart(left, right, token))
        self.whole = {self.text[t]: t for t in range(len(self.text)) if usable[t]}
        self.size = [len(t) for t in self.text]
        self.shorter = [-1] * len(self.text)
        self.automaton = ahocorasick.Automaton()
        for text, token in self.whole.items():
            self.automaton.add_word(text, (len(text) - 1, token))
            self.shorter[token] = next((self.whole[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.whole), -1)
        self.automaton.make_automaton()

    def _stay_apart(self, left: int, right: int, below: int) -> bool:
        """Whether no merge before ``below`` joins anything across the border of two tokens.

        Undoes the later of the two tokens' last merges again and again; at each moment the
        two tokens at the border must not be due to merge before the part just undone was made.
        """
        while True:
            joined = self.merged.get((left, right))
            if joined is not None and joined < below:
                return False
            if left < self.symbols and right < self.symbols:
                return True
            if left > right:
                below, left = left, self.parts[left][1]
            else:
                below, right = right + 1, self.parts[right][0]

    def _compatible(self, left: int, right: int) -> bool:
        pair = left << PAIR_BITS | right
        if len(self.apart) >= CACHED_PAIRS:
            self.apart.clear()
        self.apart[pair] = answer = self._stay_apart(left, right, len(self.text))
        return answer

    def encode_word(self, word: str) -> list[int]:
        """The ids of one word, as the split pattern gives it."""
        raw = word.encode()
        text = raw[:-1].decode("latin-1") + chr(raw[-1] + 256)
        if text in self.whole:
            return [self.ids[self.whole[text]]]
        size, shorter, apart, whole_length = self.size, self.shorter, self.apart, len(text)
        longest = [-1] * (whole_length + 1)
        for end, (back, token) in self.automaton.iter(text):  # later ends overwrite shorter tokens
            longest[end - back] = token
        out: list[int] = []
        closed = bytearray(whole_length + 1)
        at, token, before = 0, longest[0], -1
        while at < whole_length:
            end = at + size[token]
            fits = not closed[end]
            if fits and before >= 0:
                pair = before << PAIR_BITS | token
                fits = apart[pair] if pair in apart else self._compatible(before, token)
            if fits:
                out.append(token)
                at, before, token = end, token, longest[end]
            elif shorter[token] >= 0:
                token = shorter[token]
            else:
                closed[at] = 1
                token = out.pop()
                at -= size[token]
                before = out[-1] if out else -1
        ids = self.ids
        return [ids[t] for t in out]

    def _remember(self, text: str, packed: bytes) -> bytes:
        if len(text) <= LONGEST_CACHED:
            if len(self.words) >= CACHED_WORDS:
                self.words.clear()
            self.words[text] = packed
        return packed

    def _encode_chunk(self, chunk: str) -> bytes:
        """The packed ids of normalised text without white space."""
        if RARE.search(chunk):
            words = [chunk[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(chunk)]
        else:
            words = self.pattern.findall(chunk)
        known = self.words.get
        packed = b"".join([known(w) or self._remember(w, pack(f"<{len(i := self.encode_word(w))}I", *i)) for w in words])
        return self._remember(chunk, packed)

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as packed little-endian unsigned 32-bit integers."""
        pieces = self.special_pattern.split(text) if self.special_pattern else [text]
        return b"".join(np.array(self.special[p], "<u4").tobytes() if i % 2 else self._encode_plain(p)
                        for i, p in enumerate(pieces) if p)

    def _encode_plain(self, text: str) -> bytes:
        if RARE.search(text):
            text = self.normalizer.normalize_str(text)
        else:
            text = unicodedata.normalize("NFC", text).lower()
        chunks = WHITE_SPACE.split(text) if CONTROL_SEPARATORS.search(text) else text.split()
        known, encode = self.words.get, self._encode_chunk
        return b"".join([known(c) or encode(c) for c in chunks])


_LOADED: dict[int, TokenTexts] = {}


def _tokenizer(shared) -> WordBpe:
    """The tokenizer of a broadcast definition, built once per Python worker."""
    definition = shared.value
    key = hash(definition)
    if not isinstance(_LOADED.get(key), WordBpe):
        _LOADED.clear()
        _LOADED[key] = WordBpe(definition)
    return _LOADED[key]


def _token_texts(shared) -> TokenTexts:
    """The token texts of a broadcast definition, from the worker's tokenizer if it has built that."""
    definition = shared.value
    key = hash(definition)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = TokenTexts(json.loads(definition))
    return _LOADED[key]


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size_of) -> Iterator[pa.RecordBatch]:
    """Record batches of about ``BATCH_BYTES``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += size_of(row)
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def encode_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every whole text.

    Returns ``id_col``, ``n_tokens`` and ``tokens`` (little-endian unsigned 32-bit integers), one
    row per row of ``docs``. A NULL or empty text has no tokens. Other columns are not read.
    ``tokenizer_file`` is read on the driver.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    kept = docs.schema[id_col]
    schema = pa.schema([("id", _arrow(kept.dataType)), ("n_tokens", pa.int64()), ("tokens", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(shared)
        rows = ((i, bpe.encode(t.as_py() or "")) for b in batches for i, t in zip(b.column(0).to_pylist(), b.column(1)))
        yield from _in_batches(((i, len(p) // 4, p) for i, p in rows), schema, lambda r: len(r[2]) + 32)

    out = StructType([StructField("id", kept.dataType), StructField("n_tokens", LongType()), StructField("tokens", BinaryType())])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(encode, out).withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, tokenizer_file: str, tokens_col: str = "tokens") -> DataFrame:
    """``encoded`` with the column ``tokens_col`` replaced by ``decoded``, the text of its ids.

    Tokens are separated by single spaces and keep their end-of-word marks; special tokens are kept.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = encoded.sparkSession.sparkContext.broadcast(f.read())
    others = [c for c in encoded.columns if c != tokens_col]
    schema = pa.schema([*((c, _arrow(encoded.schema[c].dataType)) for c in others), ("decoded", pa.string())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = _token_texts(shared)
        rows = ((*r[:-1], texts.decode(r[-1] or b"")) for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        yield from _in_batches(rows, schema, lambda r: len(r[-1]) + 32)

    out = StructType([*(encoded.schema[c] for c in others), StructField("decoded", StringType())])
    return encoded.select(*others, tokens_col).mapInArrow(decode, out)


def _arrow(kind):
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)
