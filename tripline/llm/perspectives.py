"""Chat data from the perspective of each speaker.

A dialogue of several speakers gives as many training texts: in each, one speaker is the
assistant, whose words are learned, and the others are users with names. System turns are
instructions to all and belong to no speaker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turn numbers that are rendered as one text; longer dialogues go on in further parts.
PART_TURNS = 256
#: Turn numbers before a later part that it repeats, as context that isn't learned.
CONTEXT_TURNS = 64
SYSTEM = "system"
END = "<|end|>\n"


def _plain(text: Column) -> Column:
    """Text in which no mark of this format can occur: each ``<|`` gets a second bar."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def _name(role: Column) -> Column:
    for mark, code in (("%", "%25"), ("|", "%7C"), ("\n", "%0A")):
        role = F.replace(role, F.lit(mark), F.lit(code))
    return role


def _rendered(turn: Column, assistant: Column) -> Column:
    """Head, body and whether the body is learned."""
    own = turn["role"].eqNullSafe(assistant)
    head = F.when(own, F.lit("<|assistant|>\n")).when(turn["role"] == SYSTEM, F.lit("<|system|>\n"))
    head = head.when(turn["role"].isNull(), F.lit("<|user|>\n"))
    head = head.otherwise(F.concat(F.lit("<|user name="), _name(turn["role"]), F.lit("|>\n")))
    learned = own & (turn["kind"] == 2)
    return F.struct(head.alias("head"), F.concat(_plain(turn["text"]), F.lit(END)).alias("body"), learned.alias("learned"))


def rotate_perspectives(conversations: DataFrame, part_turns: int = PART_TURNS, context_turns: int = CONTEXT_TURNS) -> DataFrame:
    """Renders every conversation once for each of its speakers.

    Takes ``conv_id``, ``turn``, ``role`` (the speaker's name) and ``text``. Returns
    ``conv_id``; ``assistant``, the speaker whose perspective it is; ``part``, which counts
    pieces of ``part_turns`` turn numbers; ``n_turns``, those of the part itself; ``text``; and
    ``learned``, the spans of the text that a model learns, as ``start`` and ``end`` in
    characters, the end mark included. The spans are empty in a part in which the speaker says
    nothing.

    A later part begins with the system turns of the first part and with all turns of the
    ``context_turns`` numbers before it. These aren't learned again.

    Turns are in order of their number; equal numbers in order of role and text, and turns
    without a number first. A turn without a speaker is by a user without a name, who has no
    perspective. Marks of the format within a text or name are escaped, so that no text can
    add a turn. A null text is an empty turn. Repeated rows are repeated turns. A conversation
    of system and nameless turns alone gives no rows. A null ``conv_id`` is a conversation like
    others.
    """
    number = F.coalesce("turn", F.lit(0))
    turns = conversations.select(
        "conv_id", F.floor(number / part_turns).alias("part"), "turn", "role", F.coalesce("text", F.lit("")).alias("text")
    )
    speakers = turns.where(F.col("role") != SYSTEM).select(F.col("conv_id").alias("of"), F.col("role").alias("assistant")).distinct()
    # Kinds: 0 opening system turns, 1 context, 2 the part's own turns.
    to_next = (F.pmod(number, F.lit(part_turns)) >= part_turns - context_turns) & F.col("turn").isNotNull()
    own = F.struct(F.col("part").alias("part"), F.lit(2).alias("kind"))
    context = F.struct((F.col("part") + 1).alias("part"), F.lit(1).alias("kind"))
    shown = turns.withColumn("to", F.explode(F.when(to_next, F.array(own, context)).otherwise(F.array(own))))
    shown = shown.select("conv_id", "to.part", "to.kind", "turn", "role", "text")
    later = turns.where("part > 0").select(F.col("conv_id").alias("of"), F.col("part").alias("later")).distinct()
    opening = turns.where((F.col("role") == SYSTEM) & (F.col("part") == 0))
    first_context = F.lit(part_turns - context_turns)
    opening = opening.join(later, F.col("conv_id").eqNullSafe(F.col("of"))).where((F.col("later") > 1) | (F.coalesce("turn", F.lit(0)) < first_context))
    shown = shown.union(opening.select("conv_id", "later", F.lit(0), "turn", "role", "text"))

    in_order = F.sort_array(F.collect_list(F.struct("kind", "turn", "role", "text"))).alias("turns")
    parts = shown.groupBy("conv_id", "part").agg(in_order, F.count(F.when(F.col("kind") == 2, 1)).cast("int").alias("n_turns"))
    seen = parts.where("n_turns > 0").join(speakers, F.col("conv_id").eqNullSafe(F.col("of"))).withColumn(
        "shown", F.transform("turns", lambda turn: _rendered(turn, F.col("assistant")))
    )
    spans = F.aggregate(
        "shown",
        F.expr("named_struct('at', 0, 'spans', cast(array() as array<struct<start:int,end:int>>))"),
        lambda done, turn: _next_span(done, turn),
        lambda done: done["spans"],
    )
    text = F.array_join(F.transform("shown", lambda turn: F.concat(turn["head"], turn["body"])), "")
    return seen.select("conv_id", "assistant", "part", "n_turns", text.alias("text"), spans.alias("learned"))


def _next_span(done: Column, turn: Column) -> Column:
    start = done["at"] + F.length(turn["head"])
    end = start + F.length(turn["body"])
    span = F.array(F.struct(start.alias("start"), end.alias("end")))
    return F.struct(end.alias("at"), F.when(turn["learned"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))
