"""Tests for template-based boilerplate line removal. The log lines, names and addresses are synthetic."""

import math
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from levelcast.llm.line_templates import TemplateSettings, drop_recurring_lines
from levelcast.llm.queries import texts_without_boilerplate
from levelcast.operators.skew import HOT_ROWS
from levelcast.sources.scratch import create_local_df
from tests.executions import recorded
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_texts_by_id,
    word,
)

BODIES = [generate_text(seed, 60) for seed in range(8)]


def masked(line):
    tokens = re.findall(r"\S+", line, re.ASCII)
    literal_tokens = [token for token in tokens if not re.search("[0-9]", token)]
    has_word = any(
        character.isalpha() for token in literal_tokens for character in token
    )
    return tuple(
        "<*>" if has_word and token not in literal_tokens else token for token in tokens
    )


def reference_deduplicate(texts):
    """Apply the ``drop_recurring_lines`` rules in memory with default settings, yielding (doc_id, text) pairs."""
    masked_lines = {
        masked(line) for text in texts.values() for line in text.split("\n")
    } - {()}
    fields_by_line = {
        line: [(len(line), line[:2], *field) for field in enumerate(line)]
        for line in masked_lines
    }
    support = Counter(field for fields in fields_by_line.values() for field in fields)
    templates = {(): None}
    doc_ids_by_template = defaultdict(set)
    for line, fields in fields_by_line.items():
        min_support = sorted(map(support.get, fields))[
            -len(line[:2]) - math.ceil(len(line[2:]) * 3 / 5)
        ]
        templates[line] = tuple(
            field for field in fields if support[field] >= min_support
        )
    for doc_id, text in texts.items():
        for line in filter(masked, text.split("\n")):
            doc_ids_by_template[templates[masked(line)]].add(doc_id)
    for doc_id, text in texts.items():
        doc_lines = [
            (line, doc_ids_by_template[templates[masked(line)]])
            for line in text.split("\n")
        ]
        shared_lines = [line for line, ids in doc_lines if len(ids) >= 2]
        long_lines = {line for line in shared_lines if len(masked(line)) > 50}
        recurring_lines = long_lines | {
            line for line, ids in doc_lines if len(ids) >= 3
        }
        if long_lines and 2 * sum(map(len, shared_lines)) > len(text):
            recurring_lines = set(shared_lines)
        is_duplicate = 2 * sum(
            len(line) for line, _ in doc_lines if line in recurring_lines
        ) > len(text)
        yield doc_id, "\n".join(
            line
            for line, ids in doc_lines
            if line not in recurring_lines or (is_duplicate and doc_id == min(ids))
        )


def test_templates_match_variable_fields_with_or_without_digits(spark):
    texts = [
        f"2024-01-0{n} request {n * 37} served from 10.0.0.{n} in {n}ms\n{body}\n"
        f"  Posted by\t{word(n + 900)} in the  {word(n % 2 + 70)} section of this forum\r"
        for n, body in enumerate(BODIES)
    ]
    actual = collect_by_id(drop_recurring_lines(documents(spark, texts)))
    assert [(actual[n]["text"], actual[n]["dropped_lines"]) for n in range(8)] == [
        (body, 2) for body in BODIES
    ]


def test_preserves_same_leaf_lines_intra_document_repeats_and_numeric_lines(spark):
    texts = [
        f"Of the {generate_text(n, 8, 10**6)}\n\n{n} {n + 1} 7.5\n{body}"
        for n, body in enumerate(BODIES)
    ]
    texts[0] += "\nagain and again" * 5
    texts[1] += "\nagain and again"
    assert collect_by_id(drop_recurring_lines(documents(spark, texts)), "text") == dict(
        enumerate(texts)
    )


def test_preserves_short_sentences_sharing_only_a_prefix(spark):
    texts = [
        f"It was {word(n + 50)}.\n{body}\nIt is a {word(n + 60)}."
        for n, body in enumerate(BODIES)
    ]
    assert collect_by_id(drop_recurring_lines(documents(spark, texts)), "text") == dict(
        enumerate(texts)
    )


def test_drops_lines_over_fifty_words_shared_by_two_documents(spark):
    long_line = generate_text(20, 51)
    short_line = generate_text(21, 50)
    prefix = generate_text(22, 50)
    extra_lines = [
        long_line,
        long_line,
        short_line,
        short_line,
        f"{prefix} here",
        f"{prefix} there",
    ]
    bodies = [generate_text(30 + n, 120) for n in range(len(extra_lines))]
    texts = [f"{body}\n{line}" for body, line in zip(bodies, extra_lines)]
    actual = collect_by_id(drop_recurring_lines(documents(spark, texts)), "text")
    assert actual == dict(enumerate(bodies)) | {2: texts[2], 3: texts[3]}


def test_duplicate_pair_with_long_line_retains_one_intact_copy(spark):
    text = "\n".join([BODIES[0], *(generate_text(seed, 30) for seed in range(40, 45))])
    assert collect_by_id(
        drop_recurring_lines(documents(spark, [text, text])), "text"
    ) == {0: text, 1: ""}


def test_retains_one_copy_of_duplicates_unless_keep_originals_is_disabled(spark):
    duplicates_df = documents(spark, dict.fromkeys(range(5, 305), "\n".join(BODIES)))
    retained_df = drop_recurring_lines(duplicates_df).filter("text != ''")
    assert collect_by_id(retained_df, "text") == {5: "\n".join(BODIES)}
    assert set(
        collect_by_id(
            drop_recurring_lines(duplicates_df, TemplateSettings(keep_originals=False)),
            "text",
        ).values()
    ) == {""}


def test_both_joins_are_salted_for_hot_keys(spark):
    texts = {
        doc_id: "Menu\n" * (HOT_ROWS // len(BODIES) + 1) + body
        for doc_id, body in enumerate(BODIES)
    }
    with recorded(spark) as metrics:
        actual = collect_by_id(drop_recurring_lines(documents(spark, texts)), "text")
    assert (
        actual
        == dict(reference_deduplicate(texts))
        == dict(enumerate(BODIES)) | {0: texts[0]}
    )
    assert sum("salt" in plan for plan in metrics.plans) == 2


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(
        f"{word(n)} {word(n + 1)} and more\nMenu" for n in range(20_000)
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, long_text),
        (None, f"{BODIES[0]}\nMenu"),
        *[(60, f"Menu\n{BODIES[1]}")] * 3,
    ]
    extra_cols = dict.fromkeys(
        ["row", "row_key", "lines", "a.b", "dropped_lines"], F.lit("extra")
    )
    result_df = drop_recurring_lines(
        create_local_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(extra_cols)
    )

    assert result_df.columns == ["doc_id", "text", *extra_cols]
    expected = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, long_text.replace("\nMenu", "")),
        (None, BODIES[0]),
        *[(60, BODIES[1])] * 3,
    ]
    assert Counter(tuple(row[:-1]) for row in result_df.collect()) == Counter(
        (*row, *["extra"] * 4) for row in expected
    )
    assert drop_recurring_lines(documents(spark, [])).isEmpty()


def test_query_matches_reference(spark, medium_dir):
    texts = read_texts_by_id(medium_dir)
    actual = collect_by_id(texts_without_boilerplate(spark, medium_dir), "text")
    assert actual == dict(reference_deduplicate(texts)) != texts
