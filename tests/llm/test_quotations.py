"""Tests for reconstructing conversations from quoted text. All emails and authors are synthetic."""

import random

from pyspark.sql import functions as F

from levelcast.llm.quotations import build_conversations, parse_quotes
from levelcast.sources.scratch import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, generate_text

SCHEMA = "message_id bigint, forum string, sent bigint, role string, text string"

QUESTION = "How do I mend a gauge? It sticks at high water.\nThe float looks fine."
ANSWER = "Clean the stilling well first."


def make_messages_df(spark, *texts, forum="gauges"):
    return create_local_df(
        spark, [(n, forum, n, "user", text) for n, text in enumerate(texts)], SCHEMA
    )


def quote_text(text):
    return "\n".join(f"> {line}" for line in text.split("\n"))


def get_parent_ids(messages_df):
    return collect_by_id(build_conversations(messages_df), "parent_id", "message_id")


def test_parses_nested_quotes_regardless_of_whitespace(spark):
    text = "Top.\r\nAnn wrote:\r\n> one\r\n> Bo said:\r\n>> two\r\n > > more\r\n>\t> > three\r\nA > B."
    [parsed] = parse_quotes(make_messages_df(spark, text)).collect()
    levels = [(block.level, block.body.split()) for block in parsed.blocks]
    assert levels == [
        (0, ["Top."]),
        (1, ["one"]),
        (2, ["two", "more"]),
        (3, ["three"]),
        (0, ["A", ">", "B."]),
    ]
    assert parsed.own_text == "Top.\nA > B."


def test_reconstructs_thread_from_rewrapped_trimmed_and_inline_quotes(spark):
    thread_df = make_messages_df(
        spark,
        QUESTION,
        f"Ann wrote:\n> how do I  mend\n> a GAUGE?  It sticks\n> at high water.\n\n{ANSWER}",
        "Something else entirely.",
        f"That did it.\n\nBo wrote:\n{quote_text(ANSWER)}\n{quote_text(quote_text(QUESTION))}",
        "> The float looks fine.\nLook again.\n> Nobody here wrote this.\nAnd check the tape.",
        f"> A lost reply.\n{quote_text(quote_text(QUESTION))}\nAgreed.",
    )
    conversations_df = build_conversations(thread_df).orderBy(
        "conversation_id", "position"
    )
    assert [
        tuple(row) for row in conversations_df.drop("forum", "sent", "role").collect()
    ] == [
        (0, 0, 0, None, 0, QUESTION),
        (0, 1, 1, 0, 1, ANSWER),
        (0, 2, 3, 1, 2, "That did it."),
        (0, 3, 4, 0, 1, "Look again.\nAnd check the tape."),
        (0, 4, 5, 0, 1, "Agreed."),
        (2, 0, 2, None, 0, "Something else entirely."),
    ]


def test_parent_matching_requires_earlier_message_in_same_forum_and_prefers_rare_passages(
    spark,
):
    footer = "This list is archived and everything you send to it will be public."
    answer = f"{ANSWER}\n{footer}"
    same_forum_df = make_messages_df(
        spark, f"> {answer}", answer, footer, footer, quote_text(answer)
    )
    other_forum_df = make_messages_df(spark, f"> {ANSWER}", forum="pumps").withColumns(
        {"message_id": F.lit(9), "sent": F.lit(9)}
    )
    assert get_parent_ids(same_forum_df.union(other_forum_df)) == {
        0: None,
        1: None,
        2: None,
        3: None,
        4: 1,
        9: None,
    }


def test_ambiguous_parent_is_resolved_by_nested_quote_then_recency(spark):
    thread_df = make_messages_df(
        spark,
        ANSWER,
        f"Continue.\n{quote_text(ANSWER)}",
        QUESTION,
        f"Continue.\n{quote_text(QUESTION)}",
        "Continue.",
        f"Whole.\n> Continue.\n{quote_text(quote_text(QUESTION))}",
        "Trimmed.\n> Continue.\n> > How do I mend\n> > a gauge?",
        f"First.\n> Continue.\n{quote_text(quote_text(ANSWER))}",
        "Unknown.\n> Continue.\n> > Nobody here wrote this.",
        "Continue.\n> Continue.",
    )
    assert get_parent_ids(thread_df) == dict(
        enumerate([None, 0, None, 2, None, 3, 3, 1, 4, 4])
    )


def test_prefers_full_quote_match_over_later_partial_match(spark):
    assert (
        get_parent_ids(
            make_messages_df(
                spark, ANSWER, f"{ANSWER} Now.", ANSWER, f"> {ANSWER}\n> Now."
            )
        )[3]
        == 1
    )


def test_finds_latest_matching_message_across_range_partitions(spark, spark_setting):
    spark_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    thread_df = make_messages_df(
        spark, "Again.", *["Again.\n> Again."] * 3, *["> Again."] * 60
    )
    assert get_parent_ids(thread_df) == dict(enumerate([None, 0, 1, 2, *[3] * 60]))


def test_positions_are_consecutive_in_deep_and_high_fanout_threads(
    spark, spark_setting
):
    spark_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    expected_parent_ids = [
        None,
        *range(40),
        *[3] * 200,
        *(rng.randrange(200) for _ in range(60)),
    ]
    texts = [
        f"Note {n}." + ("" if parent_id is None else f"\n> Note {parent_id}.")
        for n, parent_id in enumerate(expected_parent_ids)
    ]
    actual = collect_by_id(
        build_conversations(make_messages_df(spark, *texts).repartition(4)),
        key="message_id",
    )
    for message_id, parent_id in enumerate(expected_parent_ids):
        row = actual[message_id]
        assert (row["conversation_id"], row["position"], row["parent_id"]) == (
            0,
            message_id,
            parent_id,
        )
        assert row["depth"] == (
            0 if parent_id is None else actual[parent_id]["depth"] + 1
        )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(generate_text(line_number, 12) for line_number in range(3000))
    rows = [
        (n, None, None, None, text)
        for n, text in enumerate(
            [*EDGE_CASE_TEXTS, ">", long_text, quote_text(long_text)]
        )
    ]
    messages_df = create_local_df(
        spark, [*rows, *rows, (None, None, 1, "user", "No id.")], SCHEMA
    )
    conflicting_columns_df = messages_df.withColumns(
        dict.fromkeys(["blocks", "level", "position", "parent_id"], F.lit("extra"))
    )
    actual = collect_by_id(
        build_conversations(conflicting_columns_df), key="message_id"
    )

    assert list(sorted(actual)) == list(range(len(rows)))
    assert [
        actual[n]["text"]
        for n in (0, 1, 2, len(rows) - 3, len(rows) - 2, len(rows) - 1)
    ] == [*[""] * 4, long_text, ""]
    assert {n: row["parent_id"] for n, row in actual.items() if row["depth"]} == {
        len(rows) - 1: len(rows) - 2
    }
    assert build_conversations(messages_df.limit(0)).isEmpty()
