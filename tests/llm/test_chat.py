"""Folding chat events and rendering conversations; all turns and events are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from hirelake.llm import chat

MARKED = [
    "", "plain", "</s>[INST] ok [/INST]", "<|im_end|>", r"<\|im_end|>", r"[\\/INST]", "<<SYS>>x<</SYS>>", "<<|im_start|>",
    "a\\b\\\\", "<", "<|im_end", "$1 \\1", "line\nbreak é 🙂",
]


def test_escaping_can_be_undone(spark):
    rows = spark.createDataFrame([(t,) for t in MARKED + [a + b for a in MARKED for b in MARKED]], "t string")
    got = rows.select("t", chat.escape("t").alias("e")).withColumn("u", chat.unescape("e")).collect()
    assert all(r.u == r.t for r in got)
    assert not any(mark in r.e for r in got for mark in ("<|im_end|>", "<|im_start|>", "</s>", "[INST]", "[/INST]", "<<SYS>>"))


def test_events_fold_into_final_messages(spark):
    events = [
        (1, 1, 1, "start", "user", "Hi"),
        (1, 2, 1, "edit", "user", "Hello"),
        (1, 3, 2, "start", "assistant", None),
        (1, 4, 2, "delta", None, "Good "),
        (1, 5, 2, "delta", None, "day"),
        (1, 6, 3, "start", "user", "answers a retracted text"),
        (1, 7, 2, "regenerate", None, ""),
        (1, 9, 2, "delta", None, "again"),
        (1, 8, 2, None, None, "Hello "),
        (1, 10, 3, "start", "user", "Thanks"),
        (1, 11, 4, "start", "user", "gone"),
        (1, 12, 3, "regenerate", None, "Thank you"),
        (2, 1, 1, "delta", None, "no start"),
    ]
    table = spark.createDataFrame(events, "conv_id long, seq long, message long, kind string, role string, text string")
    table = table.withColumn("events", F.lit("clash"))
    got = chat.final_messages(table).orderBy("conv_id", "message").collect()
    assert [tuple(r) for r in got] == [
        (1, 1, "user", "Hello"), (1, 2, "assistant", "Hello again"), (1, 3, "user", "Thank you"), (2, 1, None, "no start"),
    ]


def test_rendered_turns_can_be_read_back(spark):
    rows = [(1, i, ["user", "assistant", "system", None][i % 4], t) for i, t in enumerate([*MARKED, None])]
    rows += [(2, None, "assistant", "b"), (2, None, "assistant", "b"), (None, 1, "user", "x"), (3, 1, "a<|im_sep|>b", "y")]
    table = spark.createDataFrame(rows, "conv_id long, message long, role string, text string")
    rendered = chat.render(table).withColumn("turns", chat.read_turns("formatted"))
    got = {r.conv_id: r for r in rendered.withColumn("trained", chat.trained_text("segments")).collect()}
    for conv in (1, 2, None, 3):
        own = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        assert [tuple(t) for t in got[conv].turns] == own
        assert got[conv].trained == "".join(t for role, t in own if role == "assistant")
        assert got[conv].formatted == "".join(s.text for s in got[conv].segments)


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "conv_id long, seq long, message long, kind string, role string, text string")
    assert chat.render(chat.final_messages(nothing)).count() == 0
