"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation has one system turn at most, at its start, and then user and assistant
turns in pairs. Each turn is kept, given another role or deleted, and empty turns may be inserted.
The cheapest such edits are the shortest way through a graph of (turn, role before it). A way's
length is one big integer: its high digits are the cost, its low digits hold the edits' letters in
order, three bits each, with zeros behind the last one. So the smaller integer is the cheaper
repair, and of equally cheap ones the first in the alphabet.

Conversations are cut into pieces of ``PIECE`` turns. The ways through each piece are found on
their own, one for each role before and after it, and then joined like single edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.operators.running import running_totals
from gavel.sources.staging import staged

PIECE = 256
DELETE, INSERT, KEEP, REROLE = "DIKR"  # in ASCII order
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
BITS = 3  # of a letter
# The role before a turn: none, system, user, assistant. What may follow, by initial.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
SPACES = " \t\n\x0b\x0c\r"


class Ways:
    """Lengths of ways with room for ``letters`` letters."""

    def __init__(self, letters: int):
        self.size = BITS * letters

    def before(self, edits: int, count: int, cost: int, rest: int) -> int:
        """The way that starts with ``count`` edits, packed in ``edits``, and goes on with ``rest``."""
        low = rest & ((1 << self.size) - 1)
        return ((rest >> self.size) + cost << self.size) | edits << self.size - BITS * count | low >> BITS * count

    def unpacked(self, way: int) -> tuple[int, str]:
        """A way's cost and letters."""
        digits = f"{way & ((1 << self.size) - 1):0{self.size}b}"
        letters = (int(digits[i:i + BITS], 2) for i in range(0, self.size, BITS))
        return way >> self.size, "".join("DIKR"[x - 1] for x in letters if x)


def packed(letters: str) -> int:
    """Letters as digits from 1 to 4, three bits each."""
    return int("".join(f"{'DIKR'.index(x) + 1:03b}" for x in letters) or "0", 2)


def _shorter(best: dict[int, int], role: int, way: int) -> None:
    best[role] = min(best.get(role, way), way)


@lru_cache(maxsize=50_000)
def piece_ways(turns: str) -> list[tuple[int, int, int, str]]:
    """(role before, role after, cost, edits) of the shortest ways through some turns.

    ``turns`` has two characters a turn: the role's initial, then ``x`` if the turn must go, ``t`` if
    its text is cut off or ``-``. Up to two turns may be inserted before each turn and at the end;
    more never pay off.
    """
    ways, out = Ways(3 * len(turns) // 2 + 2), []
    one = {edit: packed(edit) for edit in COSTS}

    def with_inserts(best: dict[int, int]) -> dict[int, int]:
        for _ in range(2):
            for role, way in [(r, best[NEXT[r]]) for r in NEXT if NEXT[r] in best]:
                _shorter(best, role, ways.before(one[INSERT], 1, COSTS[INSERT], way))
        return best

    for end in FOLLOWS:
        best = with_inserts({end: 0})
        for i in range(len(turns) - 2, -1, -2):
            initial, fault = turns[i:i + 2]
            extra, longer = TRUNCATED_COST * (fault == "t"), {}
            for role in FOLLOWS:
                edits = [(DELETE, role, 0)]
                if fault != "x":
                    edits += [(REROLE, NEXT[role], extra), (KEEP, FOLLOWS[role].get(initial), extra)]
                for edit, after, more in edits:
                    if after in best:
                        _shorter(longer, role, ways.before(one[edit], 1, COSTS[edit] + more, best[after]))
            best = with_inserts(longer)
        out += [(role, end, *ways.unpacked(way)) for role, way in best.items()]
    return out


def cheapest_repair(pieces: list[list[tuple[int, int, int, str]]]) -> tuple[int, str]:
    """Cost and edits of the shortest way through all pieces, each given by its ways."""
    ways = Ways(sum(max(len(w[3]) for w in piece) for piece in pieces))
    best = {START: 0, ASSISTANT: 0}
    for piece in reversed(pieces):
        longer: dict[int, int] = {}
        for before, after, cost, edits in piece:
            if after in best:
                way = ways.before(packed(edits), len(edits), cost, best[after])
                longer[before] = min(longer.get(before, way), way)
        best = longer
    return ways.unpacked(best[START])


def _piece_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(conversation, piece, turns, ways)"""
    kind = pa.list_(pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
    for batch in batches:
        found = [[dict(zip(("before", "after", "cost", "edits"), w)) for w in piece_ways(t)] for t in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], ["conversation", "piece", "turns", "ways"])


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(conversation, initials, illegal, cost, audit) from (conversation, pieces)."""
    for batch in batches:
        rows = []
        for pieces in batch.column(1).to_pylist():
            initials = "".join(p["turns"][::2] for p in pieces)
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            ways = [[(w["before"], w["after"], w["cost"], w["edits"]) for w in p["ways"]] for p in pieces]
            rows.append((initials, illegal, *cheapest_repair(ways)))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64(), pa.string()))]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["conversation", "initials", "illegal", "cost", "audit"])


def repaired_turns(initials: str, audit: str) -> Iterator[tuple[int | None, str | None]]:
    """(number of the turn or None if inserted, new role or None if kept) of each turn that ``audit`` leaves."""
    number, role = 0, START
    for edit in audit:
        number += edit != INSERT
        if edit != DELETE:
            role = FOLLOWS[role][initials[number - 1]] if edit == KEEP else NEXT[role]
            yield None if edit == INSERT else number, None if edit == KEEP else ROLES[role]


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(conversation, place, number, role) from (conversation, initials, audit)."""
    for batch in batches:
        for i, (initials, audit) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
            turns = repaired_turns(initials, audit)
            place = 0
            while some := list(islice(turns, 10_000)):
                owner = batch.column(0).take(pa.array([i] * len(some)))
                places = pa.array(range(place + 1, place + len(some) + 1), pa.int64())
                yield pa.RecordBatch.from_arrays([owner, places, pa.array([n for n, _ in some], pa.int64()), pa.array([r for _, r in some], pa.string())],
                                                 ["conversation", "place", "number", "role"])
                place += len(some)


@dataclass(frozen=True)
class Repair:
    """``reports`` has one row per conversation, ``turns`` the repaired conversations."""

    reports: DataFrame
    turns: DataFrame


def repair_conversations(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> Repair:
    """Make every conversation a sequence of user and assistant turns, with as few edits as possible.

    A conversation's rows are taken by turn, NULL first; rows of one turn by role and text digest. A
    NULL role or text counts as one space, and rows with a NULL id form a conversation. Blank turns
    and repeats of an earlier role and text are deleted. ``reports`` has ``id_col``, ``gaps`` (turn
    numbers missing between the first and the last), ``blank``, ``duplicate`` and ``truncated`` turns
    (each counts for its first fault), ``illegal`` neighbours, ``cost`` and ``audit`` (the edits'
    initials). ``turns`` has ``id_col``, ``place`` from 1, ``role`` and ``text``.
    """
    given = rows.select(F.struct(F.col(id_col).alias("id")).alias("conversation"), F.col(turn_col).alias("turn"),
                        F.coalesce(role_col, F.lit(" ")).alias("role"), F.coalesce(text_col, F.lit(" ")).alias("text"))
    by_turn = [F.col("turn").asc_nulls_first(), F.col("role"), F.md5("text")]
    numbered = staged(running_totals(given, ["conversation"], by_turn, {}, "number"), "numbered-turns")

    short = numbered.select("conversation", "turn", "role", "number", F.md5("text").alias("digest"), F.rtrim("text", F.lit(SPACES)).alias("text"))
    short = short.select("conversation", "turn", "role", "number", "digest", F.right("text", F.lit(1)).alias("last"))
    same = ["conversation", "role", "digest"]
    first = short.groupBy(*same).agg(F.min("number").alias("first"))
    fault = (F.when(F.col("last") == "", "blank").when(F.col("number") > F.col("first"), "duplicate")
             .when(~F.col("last").isin(*".!?"), "truncated"))
    judged = short.join(first, same).withColumn("fault", fault)
    initial = F.left("role", F.lit(1))
    code = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("?"),
                    F.when(F.col("fault") == "truncated", "t").when(F.col("fault").isNotNull(), "x").otherwise("-"))
    in_order = F.sort_array(F.collect_list(F.struct("number", code.alias("code"))))
    pieces = (judged.groupBy("conversation", F.floor((F.col("number") - 1) / PIECE).alias("piece"))
              .agg(F.array_join(F.transform(in_order, lambda x: x.code), "").alias("turns")))
    whole = (pieces.mapInArrow(_piece_ways, f"{_kind(pieces)}, ways array<struct<before int, after int, cost bigint, edits string>>")
             .groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("piece", "turns", "ways"))).alias("pieces")))
    conversation = _kind(pieces.select("conversation"))
    repairs = staged(whole.mapInArrow(_repairs, f"{conversation}, initials string, illegal bigint, cost bigint, audit string"), "repairs")

    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    totals = judged.groupBy("conversation").agg(F.coalesce(gaps, F.lit(0)).alias("gaps"), *faults)
    reports = totals.join(repairs, "conversation").select(F.col("conversation.id").alias(id_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    kept = repairs.select("conversation", "initials", "audit").mapInArrow(_turns, f"{conversation}, place bigint, number bigint, role string")
    own = numbered.select("conversation", "number", F.col("role").alias("own_role"), "text")
    turns = (kept.join(own, ["conversation", "number"], "left")
             .select(F.col("conversation.id").alias(id_col), "place", F.coalesce("role", "own_role").alias("role"), F.coalesce("text", F.lit("")).alias("text")))
    return Repair(reports, turns)


def _kind(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(conversation, sha256) from (conversation, line) in order."""
    current, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([current, pa.array([digest.hexdigest()])], ["conversation", "sha256"])

    for batch in batches:
        for i, line in enumerate(batch.column(1).to_pylist()):
            owner = batch.column(0).slice(i, 1)
            if current is None or owner != current:
                if digest:
                    yield done()
                current, digest = owner, hashlib.sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
    if digest:
        yield done()


def conversation_digests(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``id_col`` and ``sha256`` of each conversation's lines ``role:text``; its turns are read in order, not gathered."""
    lines = turns.select(F.struct(F.col(id_col).alias("id")).alias("conversation"), "place", F.concat_ws(":", "role", "text").alias("line"))
    placed = lines.repartition("conversation").sortWithinPartitions("conversation", "place").select("conversation", "line")
    return (placed.mapInArrow(_digests, f"{_kind(placed.select('conversation'))}, sha256 string")
            .select(F.col("conversation.id").alias(id_col), "sha256"))
