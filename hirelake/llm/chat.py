"""Chat transcripts from event logs, rendered with a template for training.

A chat service logs events rather than final messages: a message starts, its text streams in
as deltas, someone edits it, an answer is generated anew. Folding the events of a message in
order gives its final text; the messages of a conversation are then rendered with marks around
each turn. Marks that occur inside a text are escaped, and the escape can be undone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Kinds of events. All carry the message's number and role; ``delta`` appends its text, the
#: others replace what the message said so far. ``regenerate`` also retracts later messages.
START, DELTA, EDIT, REGENERATE = "start", "delta", "edit", "regenerate"

TURN, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: A control string of this or another common template, with any number of escapes after its first character.
_CONTROL = (
    r"([<\[])(\\*)(\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|s>|/s>|<SYS>>|</SYS>>|INST\]|/INST\])"
)


def escape(text: str | Column) -> Column:
    """Text in which no control string occurs: a backslash follows the first character of each."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: str | Column) -> Column:
    """The text that was escaped: each control string loses one backslash."""
    return F.regexp_replace(text, _CONTROL.replace(r"(\\*)", r"\\(\\*)"), "$1$2$3")


def final_messages(events: DataFrame) -> DataFrame:
    """Folds events into final messages: ``conv_id``, ``message``, ``role`` and ``text``.

    Takes ``conv_id``, ``seq`` (the order of events in a conversation), ``message`` (the number of
    the message in it), ``kind``, ``role`` and ``text``. A message says what came with its last
    start, edit or regeneration and the deltas after that. It is retracted if an earlier message
    was regenerated later than that. Null texts add nothing, null kinds count as deltas; the role
    is the last one that is not null. Events with the same ``seq`` are folded by kind, then text.

    Events are gathered by message, not by conversation, so a long conversation is folded in
    many tasks.
    """
    resets = F.coalesce("kind", F.lit(DELTA)) != DELTA
    order = F.struct("seq", (~resets).alias("later"), F.coalesce("kind", F.lit(DELTA)), F.coalesce("text", F.lit("")).alias("text"))
    folded = events.groupBy("conv_id", "message").agg(
        F.sort_array(F.collect_list(order)).alias("events"),
        F.max(F.when(resets, order)).alias("reset"),
        F.max(F.when(F.col("kind") == REGENERATE, F.col("seq"))).alias("regenerated"),
        F.max_by("role", F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).alias("role"),
    )
    current = F.filter("events", lambda e: F.col("reset").isNull() | (e >= F.col("reset")))
    earlier = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    return (
        folded.select(
            "conv_id", "message", "role", "regenerated",
            F.array_join(F.transform(current, lambda e: e["text"]), "").alias("text"),
            F.coalesce(F.col("reset")["seq"], F.element_at("events", 1)["seq"]).alias("since"),
        )
        .withColumn("retracted", F.max("regenerated").over(earlier) > F.col("since"))
        .where("retracted is not true")
        .select("conv_id", "message", "role", "text")
    )


def render(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Formats each conversation: ``conv_id``, ``formatted`` and ``segments``.

    ``segments`` is the same text cut where the loss mask changes, as (text, trained): the texts
    of ``trained_role`` bear loss, while marks, roles and other texts do not. Messages go by
    ``message``, then role and text; null roles and texts are empty.
    """
    said = F.struct(
        "message", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def segment(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                segment(F.concat(F.lit(TURN), escape(t["role"]), F.lit(SEPARATOR)), F.lit(False)),
                segment(escape(t["text"]), t["role"] == trained_role),
                segment(F.lit(END), F.lit(False)),
            ),
        )
    )
    cut = turns.select("conv_id", segments.alias("segments"))
    return cut.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def read_turns(formatted: str | Column) -> Column:
    """Turns of formatted conversations: an array of (role, text), unescaped."""
    turns = F.filter(F.split(formatted, END.replace("|", r"\|")), lambda t: t != "")

    def turn(said: Column) -> Column:
        role = F.substring_index(said, SEPARATOR, 1)
        return F.struct(
            unescape(F.substr(role, F.lit(len(TURN) + 1))).alias("role"),
            unescape(F.substr(said, F.char_length(role) + len(SEPARATOR) + 1)).alias("text"),
        )

    return F.transform(turns, turn)


def trained_text(segments: str | Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    kept = F.filter(segments, lambda s: s["trained"])
    return F.array_join(F.transform(kept, lambda s: unescape(s["text"])), "")
