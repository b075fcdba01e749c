"""Test message threading based on quoted text. All messages are synthetic."""

import pytest
from pyspark.sql.functions import timestamp_seconds

from cardlake.llm.quotations import format_conversations, link_messages
from cardlake.sources.datasets import create_small_df
from tests.llm.corpus import LONG_TEXT

SCHEMA = "message_id string, sent_at long, role string, text string"


def create_messages_df(spark, **texts: str):
    rows = [
        (message_id, sent_at, "user", text)
        for sent_at, (message_id, text) in enumerate(texts.items())
    ]
    return create_small_df(spark, SCHEMA, rows[::-1])


def collect_threads(messages) -> dict[str, tuple]:
    rows = link_messages(messages).collect()
    return {
        row.message_id: (row.reply_to, row.conversation_id, row.turn, row.text)
        for row in rows
    }


def test_handles_nested_rewrapped_trimmed_and_orphaned_quotes(spark):
    messages = create_messages_df(
        spark,
        ask="How do I prune a pear tree? It is ten years old.",
        other="Unrelated. Thanks.",
        answer="On Monday, Ann wrote:\r\n> how do I PRUNE a\r\n> pear tree?\r\nIn winter.",
        branch="> It is ten years old.\nToo old.\n> Thanks.\nSorry.",
        thanks="Will do.\n\n > In winter.\n>\n> > How do I prune a pear tree?",
        orphan="> This message was lost.\n>> Will do.\nGood luck.",
        stranger="> A long passage out of some book. Thanks.\nWell said.",
    )
    assert collect_threads(
        messages.withColumn("sent_at", timestamp_seconds("sent_at"))
    ) == {
        "ask": (None, "ask", 0, "How do I prune a pear tree? It is ten years old."),
        "other": (None, "other", 0, "Unrelated. Thanks."),
        "answer": ("ask", "ask", 1, "In winter."),
        "branch": ("ask", "branch", 0, "Too old.\nSorry."),
        "thanks": ("answer", "ask", 2, "Will do."),
        "orphan": ("thanks", "ask", 3, "Good luck."),
        "stranger": (None, "stranger", 0, "Well said."),
    }


def test_removes_attribution_line_only_before_quote(spark):
    messages = create_messages_df(
        spark,
        story="On the wall he wrote:\nKeep out.\nStill, 3 > 2.\n> A lost remark.",
        reply="Am Montag schrieb Bo: \n\n> Keep out.\nWhy?",
        nested="> On Monday, Cy wrote:\n> > Keep out.\n>Why?\nNo idea.",
    )
    assert collect_threads(messages) == {
        "story": (None, "story", 0, "On the wall he wrote:\nKeep out.\nStill, 3 > 2."),
        "reply": ("story", "story", 1, "Why?"),
        "nested": ("reply", "story", 2, "No idea."),
    }


def test_full_quote_match_takes_precedence_over_later_sentence_match(spark):
    messages = create_messages_df(
        spark,
        notice="The office is closed on Friday. Bye.",
        digest="News of the week. The office is closed on Friday. The lift works again.",
        whole="> The office is closed\n> on Friday. Bye.\nWhy?",
        trimmed="> The office is closed on Friday.\nAll day?",
    )
    threads = collect_threads(messages)
    assert (threads["whole"][0], threads["trimmed"][0]) == ("notice", "digest")


def test_inline_quote_acts_as_sentence_boundary(spark):
    messages = create_messages_df(
        spark, inline="yes\n> and when?\nnext week", reply="> next week\nFine."
    )
    assert collect_threads(messages) == {
        "inline": (None, "inline", 0, "yes\nnext week"),
        "reply": ("inline", "inline", 1, "Fine."),
    }


def test_handles_quote_with_many_lines(spark):
    lines = LONG_TEXT.split()
    messages = create_messages_df(
        spark, first="\n".join(lines), second="Yes.\n> " + "\n> ".join(lines)
    )
    assert collect_threads(messages)["second"] == ("first", "first", 1, "Yes.")


@pytest.mark.parametrize("greeting", ["Hello.", "Hello. How are you?"])
def test_common_quote_links_to_latest_matching_message(spark, greeting):
    texts = {
        f"m{n}": f"> Hello.\nReply {n}." if n % 2 else greeting for n in range(400)
    }
    threads = collect_threads(create_messages_df(spark, **texts))
    assert all(
        threads[f"m{n}"][0] == (f"m{n - 1}" if n % 2 else None) for n in range(400)
    )


def test_long_conversation_is_split_into_ordered_parts(spark):
    texts = {f"m{n}": f"> turn {n - 1}\nturn {n}" for n in range(21)}
    texts["end"] = "> turn 20\n<|im_end|>"
    chats = (
        format_conversations(link_messages(create_messages_df(spark, **texts)), 10)
        .sort("part")
        .collect()
    )
    assert [(chat.conversation_id, chat.reply_to) for chat in chats] == [
        ("m0", None),
        ("m0", "m9"),
        ("m0", "m19"),
    ]
    assert [turn.content for turn in chats[1].messages] == [
        f"turn {n}" for n in range(10, 20)
    ]
    assert chats[2].text == (
        "<|im_start|>user\nturn 20<|im_end|>\n<|im_start|>user\n< |im_end|><|im_end|>\n"
    )


def test_handles_edge_case_rows(spark):
    rows = [
        ("timeless", None, None, "No clock."),
        ("a", 1, "user", "> No clock.\nSame instant."),
        ("a", 1, "user", "> No clock.\nSame instant."),
        ("tie", 1, "user", "> Same instant."),
        (None, None, None, None),
        ("long", 2, "user", LONG_TEXT),
        ("deep", 3, "user", ">" * 5000 + LONG_TEXT),
    ]
    messages = create_small_df(spark, SCHEMA, rows).selectExpr(
        "*", "1 message", "2 lines", "3 turn"
    )
    chats = format_conversations(link_messages(messages)).collect()
    assert {
        chat.conversation_id: [m.content for m in chat.messages] for chat in chats
    } == {
        "timeless": ["No clock.", "Same instant."],
        "tie": [""],
        None: [""],
        "long": [LONG_TEXT, ""],
    }


def test_handles_empty_input(spark):
    assert (
        format_conversations(link_messages(create_messages_df(spark))).collect() == []
    )
