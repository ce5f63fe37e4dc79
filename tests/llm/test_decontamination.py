"""Tests for benchmark decontamination. The questions and answers are synthetic."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from levelcast.llm.decontamination import (
    DecontaminationSettings,
    to_question_answer_pairs,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from levelcast.llm.queries import contaminated_documents
from levelcast.llm.wand import BlockMaxIndex
from levelcast.sources.scratch import create_local_df
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_table_rows,
    read_texts_by_id,
)

BENCHMARK_ITEMS = [
    (n, generate_text(1000 + n, 24), generate_text(2000 + n, 12)) for n in range(30)
]


def items(spark, rows=BENCHMARK_ITEMS):
    return create_local_df(
        spark, rows, "item_id bigint, question string, answer string"
    )


def pad_with_filler(text, prefix_words=100):
    return f"{generate_text(prefix_words, prefix_words)} {text} {generate_text(1, 90)}"


def find_reference_contamination(texts, item_rows):
    """Apply the overlap rule to every (text, item) pair by brute force, using the default settings."""
    for doc_id, text in enumerate(texts):
        doc_ngrams = set(zip(*(text.split()[shift:] for shift in range(5))))
        for item_id, question, answer in item_rows:
            words, question_len = f"{question} {answer}".split(), len(question.split())
            matched_positions = {
                n + offset
                for n in range(len(words))
                if tuple(words[n : n + 5]) in doc_ngrams
                for offset in range(5)
            }
            question_matches = sum(n < question_len for n in matched_positions)
            overlap = max(
                question_matches / question_len,
                (len(matched_positions) - question_matches)
                / (len(words) - question_len),
            )
            if len(matched_positions) >= 32 or (
                overlap >= 0.5 and len(matched_positions) >= min(10, len(words))
            ):
                yield doc_id, item_id, len(matched_positions)


@pytest.mark.parametrize("threshold", [0.2, 1.5, 3, 99])
def test_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(0)
    weights = rng.random((60, 203)) * (
        rng.random((60, 203)) < 1 / np.arange(1, 61)[:, None] ** 0.7
    )
    query_terms = rng.random((400, 60)) < rng.random((400, 1)) / 2
    index = BlockMaxIndex.build(*np.nonzero(weights), weights[weights > 0])

    scores = np.zeros((400, 203))
    for query, entry, score in index.search(*np.nonzero(query_terms), threshold):
        scores[query, entry] += score
    np.testing.assert_allclose(
        scores, np.where(query_terms @ weights >= threshold, query_terms @ weights, 0)
    )


def test_bm25_scores_are_normalized_by_item_self_score(spark):
    term_counts = [
        Counter(f"{question} {answer}".split())
        for _, question, answer in BENCHMARK_ITEMS
    ]

    def bm25_weight(term):
        doc_freq = sum(term in item_counts for item_counts in term_counts)
        return (
            math.log(1 + (30 - doc_freq + 0.5) / (doc_freq + 0.5))
            * term_counts[4][term]
            * 2.2
            / (term_counts[4][term] + 1.2)
        )

    expected = sum(map(bm25_weight, set(BENCHMARK_ITEMS[4][1].split()))) / sum(
        map(bm25_weight, term_counts[4])
    )
    for max_index_words in (10**6, 400):
        settings = DecontaminationSettings(max_index_words=max_index_words)
        [leak] = find_leaks(
            documents(spark, [BENCHMARK_ITEMS[4][1]]), items(spark), settings
        ).collect()
        assert tuple(leak) == (0, 4, pytest.approx(expected), 1, 0, 24)


def test_detects_leak_regardless_of_position_and_formatting(spark):
    leaked_text = f"{BENCHMARK_ITEMS[3][1].upper()}?\n\n— {BENCHMARK_ITEMS[3][2].replace(' ', ',  ')}."
    texts = [
        *(pad_with_filler(leaked_text, offset) for offset in range(0, 200, 7)),
        f"{generate_text(5, 100_000)} {leaked_text}",
    ]
    leaks = collect_by_id(find_leaks(documents(spark, texts), items(spark)))
    assert [list(leaks[n].values())[1:] for n in range(len(texts))] == [
        [3, pytest.approx(1), 1, 1, 36]
    ] * len(texts)


def test_ignores_unordered_word_overlap_and_short_matches(spark):
    words = f"{BENCHMARK_ITEMS[7][1]} {BENCHMARK_ITEMS[7][2]}".split()
    long_item_words = generate_text(77, 900, 10**6).split()
    texts = {
        1: pad_with_filler(" ".join(reversed(words))),
        2: pad_with_filler(" ".join(words[:8] + words[:7:-1])),
        3: pad_with_filler(" ".join([*words[:11], "changed", *words[12:]])),
        4: pad_with_filler(" ".join(long_item_words[400:480])),
        5: generate_text(9, 3000),
    }
    leaks_df = find_leaks(
        documents(spark, texts),
        items(spark, [*BENCHMARK_ITEMS, (99, " ".join(long_item_words), None)]),
    )
    assert sorted(leaks_df.select("doc_id", "item_id", "shared_words").collect()) == [
        (3, 7, 35),
        (4, 99, 80),
    ]


@pytest.mark.parametrize("segment_words", [64, 3])
def test_retrieval_matches_reference_for_partial_and_fragmented_leaks(
    spark, segment_words
):
    lengths = [(10, 54), (54, 10), (12, 200), (60, 14), (20, 20), (400, 400)]
    item_rows = [
        (n, generate_text(3000 + n, question_len), generate_text(4000 + n, answer_len))
        for n, (question_len, answer_len) in enumerate(lengths)
    ]
    item_rows.append((9, generate_text(9, 50), "a l " * 6))
    parts = [part.split() for _, *qa_pair in item_rows for part in qa_pair]
    texts = [
        pad_with_filler(" ".join(part), offset)
        for part in parts
        for offset in (0, 59, 123)
    ]
    texts += [pad_with_filler(" ".join(part[: len(part) // 2])) for part in parts]
    texts += [
        " ".join(pad_with_filler(" ".join(part[n : n + 5])) for n in range(0, 35, 5))
        for part in parts
    ]

    settings = DecontaminationSettings(segment_words=segment_words)
    leaks_df = find_leaks(documents(spark, texts), items(spark, item_rows), settings)
    expected = list(find_reference_contamination(texts, item_rows))
    assert (
        sorted(leaks_df.select("doc_id", "item_id", "shared_words").collect())
        == expected
    )
    assert {doc_id for doc_id, *_ in expected} >= set(range(3 * len(parts)))


def test_uses_last_sentence_of_plain_text_item_as_answer(spark):
    texts = ["How high? Very. Two metres.\n", "No stop", None]
    items_df = create_local_df(spark, enumerate(texts), "item_id int, text string")
    assert sorted(to_question_answer_pairs(items_df).collect()) == [
        (0, "How high? Very.", " Two metres.\n"),
        (1, "No stop", ""),
        (2, None, None),
    ]


def test_handles_edge_case_rows(spark):
    null_id_item = (None, None, "one two three four five")
    items_df = items(
        spark,
        [
            BENCHMARK_ITEMS[0],
            BENCHMARK_ITEMS[0],
            (1, None, None),
            (2, "x", ""),
            null_id_item,
        ],
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, BENCHMARK_ITEMS[0][1]),
        (50, BENCHMARK_ITEMS[0][1]),
        (None, "One, two, three, four, five!"),
    ]
    docs_df = create_local_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(["item_id", "longest"], F.lit("extra"))
    )

    flagged_rows = flag_contaminated(docs_df, items_df).collect()
    assert len(flagged_rows) == len(rows) and {row.longest for row in flagged_rows} == {
        "extra"
    }
    assert Counter(
        (row.doc_id, row.item_id) for row in flagged_rows if row.contaminated
    ) == {(50, 0): 2, (None, None): 1}
    assert collect_by_id(drop_contaminated(docs_df, items_df), "text") == dict(
        enumerate(EDGE_CASE_TEXTS)
    )
    assert drop_contaminated(docs_df, items_df.limit(0)).count() == len(rows)
    assert flag_contaminated(docs_df.limit(0), items_df).isEmpty()


def test_query_flags_exactly_the_documents_containing_benchmark_items(
    spark, medium_dir
):
    def normalize(text):
        return f" {' '.join(re.findall(r'\w+', text.lower()))} "

    benchmark = [
        normalize(row["text"]) for row in read_table_rows(medium_dir, "benchmark")
    ]
    texts = {
        doc_id: normalize(text) for doc_id, text in read_texts_by_id(medium_dir).items()
    }
    expected = {
        doc_id: any(item in text for item in benchmark)
        for doc_id, text in texts.items()
    }
    assert collect_by_id(
        contaminated_documents(spark, medium_dir), "contaminated"
    ) == expected and any(expected.values())
