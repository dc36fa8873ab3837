"""Tests for reply threading. All messages are synthetic."""

import random
import textwrap

import pytest

from tests.builders import collect_by_key, frame
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    LONG_TEXT,
    assert_passthrough_columns_preserved,
    generate_prose,
    with_conflicting_columns,
)
from tillwatch.llm import queries
from tillwatch.llm.quotations import own_text, passages
from tillwatch.llm.reply_threads import build_dialogues, link_replies

MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.mark.parametrize(
    ("text", "own"),
    [
        (
            "\n a > b, as she wrote:\n\nnothing \n",
            "\n a > b, as she wrote:\n\nnothing \n",
        ),
        (
            "On Monday, Sam wrote:\r\n\r\n> Kim wrote:\r\n> > First.\r\n> Second.\r\n\r\nThird.",
            "Third.",
        ),
        ("> One?\nYes.\n\n>Two?\n  No.", "Yes.\n  No."),
        ("Try:\n```\n>>> 1 + 1\n```", "Try:\n```\n>>> 1 + 1\n```"),
        ("Agreed.\n-----Original Message-----\nShall we?", "Agreed."),
        (">" * 10_000, ""),
        (None, ""),
    ],
)
def test_removes_quotes_and_attribution_lines(text, own):
    assert own_text(text) == own


def test_passage_key_ignores_quote_level_case_and_wrapping():
    [original] = passages("Is the Straße closed?")[0]
    assert original in passages("> > is THE\n>>  strasse closed")[2]


def test_extracts_lines_and_sentences_per_quote_level():
    text = "Kim wrote:\n> «Pi» is 3.14! Or\n> not\n>\n> at all\n```\n> ls\n```"
    assert passages(text) == {
        0: {b"ls"},
        1: {b"piis314or", b"not", b"atall", b"piis314", b"ornot"},
    }
    assert passages(None) == passages("> ...\n \n") == {}


def test_links_messages_with_no_words(spark):
    linked_df = link_replies(
        frame(
            spark, [(1, 0, "user", None), (1, 1, "assistant", "> ...")], MESSAGE_SCHEMA
        )
    )
    assert collect_by_key(linked_df, "turn", "content", "parent_turn") == {
        0: ("", None),
        1: ("", 0),
    }


@pytest.fixture(params=[7, 10_000], ids=["across_batches", "in_one_batch"])
def batch_rows(spark, request):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", request.param)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_reconstructs_random_reply_tree_from_rewrapped_nested_quotes(
    spark, no_broadcasts, batch_rows
):
    rng = random.Random(0)
    texts = [generate_prose(30, 0)]
    expected = {0: (generate_prose(30, 0), None, 0, 0, 0)}
    for turn in range(1, 120):
        parent = max(turn - rng.choice([1, 1, 1, 2, 9]), 0)
        content, (parent_content, grandparent, _, branch, depth) = (
            generate_prose(30, turn),
            expected[parent],
        )
        nested_quote = (
            ""
            if grandparent is None
            else textwrap.indent(expected[grandparent][0], ">> ")
        )
        texts.append(
            f"{nested_quote}\n{textwrap.indent(textwrap.fill(parent_content, 40), '> ')}\n{content}"
        )
        is_first_reply = all(node[1] != parent for node in expected.values())
        expected[turn] = (
            content,
            parent,
            0,
            branch if is_first_reply else turn,
            depth + 1,
        )
    messages_df = frame(
        spark,
        [(7, turn, "user", text) for turn, text in enumerate(texts)],
        MESSAGE_SCHEMA,
    )
    assert (
        collect_by_key(
            link_replies(messages_df),
            "turn",
            "content",
            "parent_turn",
            "thread",
            "branch",
            "depth",
        )
        == expected
    )


def test_builds_dialogues_from_quotes_with_edge_case_rows(spark):
    rows = [
        (1, 0, "user", "Where is the key? Thanks."),
        (1, 1, "user", "What does it cost? Thanks."),
        (1, 2, "assistant", "> What does it cost? Thanks.\nNothing."),
        (1, 2, "assistant", "> What does it cost? Thanks.\nNothing."),
        (1, 3, "assistant", "> Never written.\n>> Where is the key?\nUnder the mat."),
        (1, 4, None, None),
        (1, 9, "user", f"> Said only later.\n{LONG_TEXT}"),
        (1, 10, "user", "Said only later."),
        (2, 0, "user", "> Where is the key?\nAnother conversation."),
        (2, None, "user", "No turn."),
        (None, 1, "user", ""),
    ]
    linked_df = link_replies(
        with_conflicting_columns(
            frame(spark, rows, MESSAGE_SCHEMA), "depth", "content", "_place"
        )
    )
    assert_passthrough_columns_preserved(linked_df.drop("text").collect())
    assert linked_df.count() == len(rows)
    assert linked_df.filter("turn = 9").first().content == LONG_TEXT
    dialogues_df = build_dialogues(linked_df, max_messages=2)
    assert_same_rows(
        dialogues_df.select(
            "conv_id",
            "thread",
            "branch",
            "part",
            "messages.turn",
            "messages.quote_level",
        ),
        [
            (1, 0, 0, 0, [0, 1], [None, None]),
            (1, 0, 0, 1, [2], [1]),
            (1, 0, 3, 0, [3], [2]),
            (1, 0, 3, 1, [4], [None]),
            (1, 9, 9, 0, [9, 10], [None, None]),
            (2, 0, 0, 0, [0], [None]),
            (2, None, None, None, [None], [None]),
            (None, None, None, None, [1], [None]),
        ],
    )


def test_empty_input_produces_no_dialogues(spark):
    assert (
        build_dialogues(link_replies(frame(spark, [], MESSAGE_SCHEMA))).collect() == []
    )


def test_conversations_without_quotes_are_unchanged(spark, medium_data):
    dialogues_df = queries.chat_dialogues(spark, medium_data)
    exploded_df = dialogues_df.selectExpr("conv_id", "posexplode(messages)").select(
        "conv_id", "pos", "col.role", "col.content"
    )
    assert_same_rows(
        exploded_df, queries.read_table(spark, medium_data, "conversations").collect()
    )
