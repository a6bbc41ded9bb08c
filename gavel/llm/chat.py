"""Training dialogues seen from every participant's side.

For each participant of a conversation the whole dialogue is rendered once with that speaker as
the assistant and everybody else as a named user; only the assistant's words are trained on. A
rendering is a sequence of segments, one per turn, so a conversation of any length never has
to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.operators.running import running_totals

BEGIN, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
NAMELESS = "unknown"


def _plain(text: Column) -> Column:
    """``text`` with the control markers in it broken up by a backslash, so that it cannot end or begin a turn."""
    return F.regexp_replace(text, r"<(?=\|im_(start|end)\|>)", r"<\\")


def _header(kind: Column, name: Column) -> Column:
    return F.concat(F.lit(BEGIN), kind, F.when(kind == "user", F.concat(F.lit(" name="), name)).otherwise(F.lit("")), F.lit("\n"))


def rotate_perspectives(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                        speaker_col: str = "role", text_col: str = "text") -> DataFrame:
    """Render every conversation once per participant.

    Returns ``conv_id``, ``perspective`` (the speaker who is the assistant), ``position`` (from 1),
    ``speaker``, ``segment`` (the turn as rendered) and ``mask_start`` and ``mask_end``: the
    characters of the segment to train on, counted from 0, end left out; both are NULL where
    nothing is trained. A rendering is its segments joined in order of ``position``.

    Turns are ordered by turn number, NULLs last, then by speaker and text; repeated rows are
    rendered as often as they occur. Control markers in texts and names get a backslash, and line breaks
    in names become spaces. The speaker ``system`` stays the system in all renderings
    and, like turns without a speaker, gives no perspective, so a conversation with no other
    speaker has no rendering. A NULL text is an empty turn. Other columns are not read.
    """
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(speaker_col), F.lit(NAMELESS)).alias("speaker"),
                        F.col(speaker_col).isNotNull().alias("named"), _plain(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
    order = [F.col("turn").isNull(), F.col("turn"), F.col("speaker"), F.col("text")]
    placed = running_totals(rows, ["conv_id"], order, {}, "position")
    people = (rows.where(F.col("named") & (F.col("speaker") != SYSTEM))
              .select(F.col("conv_id").alias("__conv"), F.col("speaker").alias("perspective")).distinct())
    own = F.col("named") & (F.col("speaker") == F.col("perspective"))
    kind = F.when(own, "assistant").when(F.col("speaker") == SYSTEM, SYSTEM).otherwise("user")
    head = _header(kind, _plain(F.regexp_replace("speaker", r"[\r\n]+", " ")))
    return (placed.join(people, F.col("conv_id").eqNullSafe(F.col("__conv")))
            .withColumns({"head": head, "trained": own})
            .select("conv_id", "perspective", "position", "speaker",
                    F.concat("head", "text", F.lit(END + "\n")).alias("segment"),
                    F.when(F.col("trained"), F.length("head")).alias("mask_start"),
                    F.when(F.col("trained"), F.length("head") + F.length("text") + len(END)).alias("mask_end")))
