"""Tests for the Katz backoff model against an in-memory reference implementation."""

import math
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from levelcast.llm.katz import KatzSettings, fit_katz, good_turing_discounts, score_katz
from levelcast.llm.katz_store import load_katz, save_katz
from levelcast.llm.queries import language_model_scores
from levelcast.llm.vocabulary import add_one_scores, count_words
from levelcast.sources.scratch import create_local_df
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    fold,
    generate_text,
    tokenize_on_whitespace,
    read_texts_by_id,
)

START, END = " ", ""


def tokens(text):
    return [*tokenize_on_whitespace(text), END]


def ngrams(text, order):
    padded = [START] * (order - 1) + tokens(text)
    return list(zip(*(padded[shift:] for shift in range(order))))


class ReferenceKatzModel:
    def __init__(self, texts, settings):
        self.order = settings.order
        self.stored = defaultdict(dict)
        for order in range(1, settings.order + 1):
            counts = Counter(ngram for text in texts for ngram in ngrams(text, order))
            context_totals = Counter()
            discounts = good_turing_discounts(
                Counter(counts.values()), settings.discount_limit
            )
            for ngram, count in counts.items():
                context_totals[ngram[:-1]] += count
            for (*context, word), count in counts.items():
                if (
                    count > 1
                    or settings.longest_singleton is None
                    or order <= settings.longest_singleton
                ):
                    discounted_count = (
                        count
                        * discounts[min(count, len(discounts)) - 1]
                        * (1 - settings.reserve)
                    )
                    self.stored[tuple(context)][word] = (
                        discounted_count / context_totals[tuple(context)]
                    )
        self.words = list(self.stored[()])
        self.backoff = cache(self.backoff)

    def probability(self, context, word):
        if word in self.stored[context]:
            return self.stored[context][word]
        return self.backoff(context) * (
            self.probability(context[1:], word) if context else 1 / len(self.words)
        )

    def backoff(self, context):
        seen_probs = self.stored[context]
        return (1 - sum(seen_probs.values())) / (
            1
            - sum(self.probability(context[1:], word) for word in seen_probs if context)
        )

    def score(self, text):
        return sum(
            math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram in ngrams(text, self.order)
        )


def score_add_one_smoothing(text, counts):
    total = counts.total() + len(counts) + 1
    return sum(math.log10((counts[token] + 1) / total) for token in tokens(text))


# Skewed corpus: one unigram and one bigram each account for a third of the tokens.
TRAINING_TEXTS = [
    *(generate_text(seed, 150) for seed in range(40)),
    *["the " * 200] * 30,
    *["of the " * 100] * 30,
    *EDGE_CASE_TEXTS,
]
HELD_OUT_TEXTS = [
    *(generate_text(seed, 80, 9000) for seed in range(100, 110)),
    "the of the the zzz",
    generate_text(7, 30_000),
    *EDGE_CASE_TEXTS,
]


@pytest.mark.parametrize(
    "settings",
    [
        KatzSettings(order=1, batches=1),
        KatzSettings(order=3, longest_singleton=1, batches=1),
        KatzSettings(
            order=4, longest_singleton=4, shard_tokens=500, common_words=20, batches=1
        ),
    ],
)
def test_loaded_model_scores_match_reference(spark, settings, tmp_path):
    save_katz(fit_katz(documents(spark, TRAINING_TEXTS), settings), str(tmp_path))
    model = load_katz(spark, str(tmp_path))
    reference = ReferenceKatzModel(TRAINING_TEXTS, settings)
    texts = TRAINING_TEXTS[:3] + HELD_OUT_TEXTS
    scores = collect_by_id(
        score_katz(documents(spark, texts).withColumn("score", F.lit("extra")), model)
    )

    assert [scores[n]["score"] for n in range(len(texts))] == pytest.approx(
        [reference.score(text) for text in texts]
    )
    assert scores[0]["perplexity"] == pytest.approx(10 ** (-scores[0]["score"] / 151))
    for *context, _ in ngrams(f"of the the zzz {TRAINING_TEXTS[0]}", settings.order)[
        :12
    ]:
        vocab_mass = sum(
            reference.probability(tuple(context), word) for word in reference.words
        )
        assert vocab_mass + len(reference.words) * reference.probability(
            tuple(context), "zzz"
        ) == pytest.approx(1, abs=1e-9)


def test_singleton_trigrams_are_not_pruned_by_default(spark):
    texts = TRAINING_TEXTS[:10]
    docs_df = documents(spark, texts)
    reference = ReferenceKatzModel(texts, KatzSettings(longest_singleton=3))
    scores = collect_by_id(score_katz(docs_df, fit_katz(docs_df)), "score")
    assert scores == pytest.approx(dict(enumerate(map(reference.score, texts))))


def test_good_turing_discounted_mass_equals_singleton_mass():
    freq_of_freqs = {1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 42}
    discounts = good_turing_discounts(freq_of_freqs, 5)
    assert (
        discounts[0] == pytest.approx((0.6 - 0.252) / (1 - 0.252))
        and discounts[-1] == 1
    )
    assert sum(
        freq_of_freqs[count] * count * (1 - discounts[count - 1])
        for count in freq_of_freqs
    ) == pytest.approx(freq_of_freqs[1])
    assert len(good_turing_discounts(freq_of_freqs | {6: 0}, 5)) == 5
    assert list(good_turing_discounts({2: 7}, 2)) == [0.5, 0.75, 1]


def test_add_one_scores_include_rare_words(spark):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens(text))
    vocabulary = count_words(documents(spark, TRAINING_TEXTS), common_words=10)
    actual = collect_by_id(add_one_scores(documents(spark, HELD_OUT_TEXTS), vocabulary))
    assert (vocabulary.tokens, vocabulary.distinct) == (counts.total(), len(counts))
    for doc_id, text in enumerate(HELD_OUT_TEXTS):
        in_vocab_count = sum(token in counts for token in tokens(text))
        assert list(actual[doc_id].values())[1:] == [
            len(tokens(text)),
            in_vocab_count,
            pytest.approx(score_add_one_smoothing(text, counts)),
        ]


def test_handles_empty_corpus_and_edge_case_ids(spark):
    docs_df = create_local_df(
        spark, [(1, "a b"), (1, "a b"), (None, "c"), (-(2**63), None)], DOCUMENTS_SCHEMA
    )
    model = fit_katz(docs_df.limit(0), KatzSettings(order=2, batches=1))
    assert collect_by_id(score_katz(docs_df, model), "score") == {1: 0, -(2**63): 0}
    assert collect_by_id(add_one_scores(docs_df, model.vocabulary), "n_tokens") == {
        1: 6,
        -(2**63): 1,
    }
    assert score_katz(docs_df.limit(0), model).isEmpty()


def test_query_fits_on_training_folds_only(spark, small_dir):
    texts = read_texts_by_id(small_dir)
    actual = collect_by_id(language_model_scores(spark, small_dir))
    train_texts = [text for doc_id, text in texts.items() if fold(doc_id, 7) != 2]
    reference = ReferenceKatzModel(train_texts, KatzSettings())
    counts = Counter(token for text in train_texts for token in tokens(text))

    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        doc_tokens = tokens(texts[doc_id])
        assert (row["held_out"], row["n_tokens"]) == (
            fold(doc_id, 7) == 2,
            len(doc_tokens),
        )
        assert row["n_known"] == sum(token in counts for token in doc_tokens)
        assert row["base_score"] == pytest.approx(
            score_add_one_smoothing(texts[doc_id], counts)
        )
        assert row["score"] == pytest.approx(reference.score(texts[doc_id]))
    assert {row["train_tokens"] for row in actual.values()} == {counts.total()}
    assert (
        sum(
            row["score"] - row["base_score"]
            for row in actual.values()
            if row["held_out"]
        )
        > 0
    )


@pytest.mark.parametrize("longest_singleton", [None, 2])
def test_shard_batching_and_replication_do_not_change_scores(spark, longest_singleton):
    settings = KatzSettings(
        longest_singleton=longest_singleton, shard_tokens=400, batches=3
    )
    train_texts = TRAINING_TEXTS[30:45]
    texts = TRAINING_TEXTS[30:33] + HELD_OUT_TEXTS
    scores = collect_by_id(
        score_katz(
            documents(spark, texts), fit_katz(documents(spark, train_texts), settings)
        ),
        "score",
    )
    assert scores == pytest.approx(
        dict(enumerate(map(ReferenceKatzModel(train_texts, settings).score, texts)))
    )


def test_storage_is_under_ten_bytes_per_trigram_including_weights(spark):
    texts = [generate_text(seed, 3000) for seed in range(20)]
    trigram_df = fit_katz(documents(spark, texts), KatzSettings(batches=1)).tables[-1]
    trigrams = {ngram for text in texts for ngram in ngrams(text, 3)}
    assert trigram_df.selectExpr("sum(length(records))").first()[0] < 10 * len(trigrams)


def test_load_rejects_incompatible_model_format(spark, tmp_path):
    (tmp_path / "model.json").write_text('{"settings": {}, "levels": []}')
    with pytest.raises(ValueError, match="another layout"):
        load_katz(spark, str(tmp_path))
