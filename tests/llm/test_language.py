"""Tests for language identification against reference n-gram profiles and distances. The sentences are synthetic."""

from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F

from levelcast.llm import language
from levelcast.llm.language import (
    LanguageProfiles,
    ProfileSettings,
    identify_language,
    learn_profiles,
    ngram_key,
)
from levelcast.llm.queries import document_languages
from levelcast.sources.scratch import create_local_df
from tests.llm.corpora import collect_by_id, documents, fold, read_table_rows

SMALL_SETTINGS = ProfileSettings(
    longest_ngram=5, language_ngrams=120, document_ngrams=40
)

SENTENCES = [
    (
        "en",
        "The river rose through the night, and the gauge at the bridge stood at three metres.",
    ),
    (
        "de",
        "Der Fluss stieg über Nacht, und der Pegel an der Brücke zeigte drei Meter.",
    ),
    ("ru", "Река поднялась за ночь, и уровень воды у моста достиг трёх метров."),
]


def make_labelled_df(spark, rows):
    return create_local_df(spark, rows, "lang string, text string")


def count_ngrams(text):
    padded_words = [f" {word} " for word in regex.findall(r"[\pL\pM]+", text.lower())]
    ngrams = (
        word[start : start + n]
        for word in padded_words
        for n in range(1, 6)
        for start in range(len(word) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def build_ngram_profile(text, size, tie_breaker=str):
    counts = count_ngrams(text)
    return sorted(counts, key=lambda ngram: (-counts[ngram], tie_breaker(ngram)))[:size]


def similarity(text, lang_profile):
    doc_profile = build_ngram_profile(text, 40, ngram_key)
    distance = sum(
        abs(lang_profile.index(ngram) - rank) if ngram in lang_profile else 120
        for rank, ngram in enumerate(doc_profile)
    )
    return 1 - distance / (120 * len(doc_profile))


def test_profiles_and_distances_match_reference(spark):
    invalid_rows = [(None, "zzz"), ("fr", None), ("es", "12")]
    profiles = learn_profiles(
        make_labelled_df(spark, SENTENCES * 2 + invalid_rows), SMALL_SETTINGS
    )
    assert profiles.ngrams == {
        lang: build_ngram_profile(text, 120) for lang, text in SENTENCES
    }

    texts = [
        "THE WATER AT THE WEIR",
        "Das Wasser an der Schleuse…",
        "Вода у плотины",
        "a1b",
        "the вода " * 60_000,
    ]
    actual = collect_by_id(identify_language(documents(spark, texts), profiles))
    assert [actual[doc_id]["lang_pred"] for doc_id in (0, 1, 2)] == ["en", "de", "ru"]
    for doc_id, text in enumerate(texts):
        *_, second_best, best = sorted(
            (similarity(text, profile), lang)
            for lang, profile in profiles.ngrams.items()
        )
        row = actual[doc_id]
        assert (row["score"], row["margin"]) == pytest.approx(
            (best[0], best[0] - second_best[0])
        )
        assert row["lang_pred"] == best[1]


def test_handles_edge_case_rows(spark):
    identical_profiles = LanguageProfiles({"b": ["x"], "a": ["x"]})
    docs_df = documents(
        spark, [None, "", " \n", "12 + 3 = 😀", "\u0301", "x", "水"]
    ).withColumn("Score", F.lit("extra"))
    result_df = identify_language(
        docs_df.withColumn("row", F.lit(7)), identical_profiles
    )

    assert result_df.columns == [
        "doc_id",
        "text",
        "Score",
        "row",
        "lang_pred",
        "margin",
    ]
    actual = collect_by_id(result_df)
    assert [actual[doc_id]["lang_pred"] for doc_id in range(7)] == [
        *["und"] * 5,
        "a",
        "a",
    ]
    assert [doc_id for doc_id, row in actual.items() if row["Score"]] == [5]
    assert identify_language(docs_df.union(docs_df), identical_profiles).count() == 14
    assert identify_language(docs_df.limit(0), identical_profiles).collect() == []
    assert set(
        collect_by_id(
            identify_language(docs_df, learn_profiles(make_labelled_df(spark, []))),
            "lang_pred",
        ).values()
    ) == {"und"}


def test_rejects_label_cardinality_above_max_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        learn_profiles(make_labelled_df(spark, SENTENCES))


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(medium_dir, "documents")
    }
    actual = collect_by_id(document_languages(spark, medium_dir))
    assert {doc_id: row["held_out"] for doc_id, row in actual.items()} == {
        n: fold(n, 4) == 2 for n in labels
    }
    assert all(0 <= row["score"] <= 1 for row in actual.values())
    is_correct = [
        row["lang_pred"] == labels[doc_id]
        for doc_id, row in actual.items()
        if row["held_out"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
