"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile lists a text's most frequent n-grams, extracted from its space-padded words. Each document
is assigned the language whose profile has the smallest out-of-place distance to its own.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelcast.llm.arrays import (
    lengths_to_offsets,
    owners,
    concat_ranges,
    stable_argsort,
    value_counts,
)
from levelcast.llm.tables import limit_arrow_batch_size, unpack_row, pack_row
from levelcast.llm.words import extract_words, text_chunks, text_slices

UNDETERMINED = "und"

# Profiles are sent to every executor, so input with more distinct languages than this is rejected.
MAX_LANGUAGES = 2000

# Base of the polynomial hash used for n-gram keys. It is larger than any Unicode code point.
KEY_BASE = 1_575_931

_PREDICTION = pa.struct(
    [("lang_pred", pa.string()), ("score", pa.float64()), ("margin", pa.float64())]
)


@dataclass(frozen=True)
class ProfileSettings:
    longest_ngram: int = 5
    language_ngrams: int = 1000
    document_ngrams: int = 300


@dataclass(frozen=True)
class LanguageProfiles:
    """The top n-grams of each language, in descending order of frequency."""

    ngrams: Mapping[str, Sequence[str]]
    settings: ProfileSettings = ProfileSettings()


def learn_profiles(
    documents: DataFrame, settings: ProfileSettings = ProfileSettings()
) -> LanguageProfiles:
    """Build an n-gram profile per ``lang`` from ``text``, ignoring rows with no language or no letters.

    Word counts are aggregated first, so each distinct word is split into n-grams only once. Ties in
    n-gram frequency are broken alphabetically.
    """
    limit_arrow_batch_size(documents.sparkSession)
    labelled_df = documents.select("lang", "text").dropna()
    word_counts_df = (
        labelled_df.mapInArrow(_count_words, "lang string, word string, count bigint")
        .groupBy("lang", "word")
        .agg(F.sum("count").alias("count"))
    )
    top_ngrams_df = (
        word_counts_df.selectExpr("lang", "count", "concat(' ', word, ' ') AS word")
        .selectExpr("*", f"explode(sequence(1, {settings.longest_ngram})) AS n")
        .selectExpr(
            "*",
            "explode(if(n <= length(word), sequence(1, length(word) - n + 1), NULL)) AS start",
        )
        .selectExpr("lang", "count", "substring(word, start, n) AS ngram")
        .groupBy("lang", "ngram")
        .agg(F.sum("count").alias("count"))
        .where("ngram != ' '")
        .selectExpr(
            "lang",
            "ngram",
            "row_number() OVER (PARTITION BY lang ORDER BY count DESC, ngram) AS rank",
        )
        .where(f"rank <= {settings.language_ngrams}")
    )
    profiles_df = top_ngrams_df.groupBy("lang").agg(
        F.expr("array_sort(collect_list(struct(rank, ngram))).ngram")
    )
    profiles = dict(profiles_df.limit(MAX_LANGUAGES + 1).collect())
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(
            f"the column lang holds more than {MAX_LANGUAGES} different values"
        )
    return LanguageProfiles(profiles, settings)


def identify_language(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``margin``, based only on each row's full ``text``. Requires no shuffle.

    ``score`` is 1 minus the out-of-place distance normalised by its maximum, and ``margin`` is the
    difference from the second-best score. Ties go to the language that sorts first. The prediction is
    ``und`` with score 0 if the text is null or has no letters, or if there are no profiles. Existing
    columns with these three names are overwritten; all others are preserved.
    """
    limit_arrow_batch_size(documents.sparkSession)

    @F.arrow_udf("lang_pred string, score double, margin double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _ProfileMatcher(profiles)
        for texts in batches:
            yield pa.concat_arrays(
                [matcher.predict(texts[rows]) for rows in text_slices(texts, 1 << 17)]
            )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    predictions_df = documents.select(
        pack_row(documents), predict.asNondeterministic()("text").alias("found")
    )
    return unpack_row(
        predictions_df, **{name: F.col("found")[name] for name in _PREDICTION.names}
    )


def ngram_key(ngram: str) -> int:
    """Hash an n-gram to a 64-bit key. Keys also break frequency ties within a document, shorter n-grams first."""
    key = 0
    for character in ngram:
        key = (key * KEY_BASE + ord(character)) % 2**64
    return key


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, 4 << 20):
        for language in chunk["lang"].unique():
            texts = chunk["text"].filter(pc.equal(chunk["lang"], language))
            words, counts = (
                extract_words(texts, digits=False).values.value_counts().flatten()
            )
            languages = pa.repeat(language, len(words))
            yield pa.record_batch(
                {"lang": languages, "word": words.cast("string"), "count": counts}
            )


class _ProfileMatcher:
    def __init__(self, profiles: LanguageProfiles):
        self.settings = profiles.settings
        self.languages = sorted(profiles.ngrams)
        keys = [
            np.fromiter(map(ngram_key, profiles.ngrams[language]), np.uint64)
            for language in self.languages
        ]
        self.known = pd.Index(
            np.unique(np.concatenate([np.zeros(0, np.uint64), *keys]))
        )
        self.members = [self.known.get_indexer(language_keys) for language_keys in keys]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        scores = self._scores(*self._document_profiles(texts))
        has_letter = (
            pc.match_substring_regex(texts, r"\p{L}")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        scores[:, ~has_letter] = 0
        label_indices = np.where(has_letter, scores.argmax(axis=0), len(self.languages))
        second_best, best = np.sort(scores, axis=0)[-2:]
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_indices)
        return pa.StructArray.from_arrays(
            [labels, pa.array(best), pa.array(best - second_best)], type=_PREDICTION
        )

    def _scores(self, keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return a language-by-document score matrix, padded with two rows of zeros."""
        penalty = self.settings.language_ngrams
        doc_idx = owners(sizes)
        doc_ranks = concat_ranges(np.zeros_like(sizes), sizes)
        ngram_ids = self.known.get_indexer(keys)
        scores = np.zeros((len(self.languages) + 2, len(sizes)))
        for lang_scores, lang_ngram_ids in zip(scores, self.members):
            lang_ranks = np.full(len(self.known) + 1, -penalty)
            lang_ranks[lang_ngram_ids] = np.arange(len(lang_ngram_ids))
            distance = np.bincount(
                doc_idx,
                np.minimum(np.abs(lang_ranks[ngram_ids] - doc_ranks), penalty),
                len(sizes),
            )
            lang_scores[:] = 1 - distance / (penalty * np.maximum(sizes, 1))
        return scores

    def _document_profiles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated n-gram keys of all document profiles, each in rank order, and the profile sizes."""
        padded = [
            f" {words.decode()} "
            for words in extract_words(texts, digits=False).joined().to_pylist()
        ]
        keys = self._ngram_keys(
            np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
                np.uint64
            )
        )
        offsets = lengths_to_offsets([len(text) for text in padded])
        profiles = []
        for start, stop in zip(offsets, offsets[1:]):
            ngrams, counts = (
                column[1:] for column in value_counts(keys[:, start:stop])
            )
            profiles.append(
                ngrams[stable_argsort(-counts)[: self.settings.document_ngrams]]
            )
        return np.concatenate(profiles), np.array(
            [len(profile) for profile in profiles]
        )

    def _ngram_keys(self, code_points: np.ndarray) -> np.ndarray:
        """Return n-gram keys by length and position, with 0 for a lone space or an n-gram crossing a word boundary."""
        is_letter = code_points != ord(" ")
        keys = np.zeros((self.settings.longest_ngram, len(code_points)), np.uint64)
        keys[0] = code_points * is_letter
        hashes = code_points
        in_word = is_letter | np.roll(is_letter, -1)
        for shift in range(1, self.settings.longest_ngram):
            hashes = hashes[:-1] * np.uint64(KEY_BASE) + code_points[shift:]
            in_word = in_word[:-1]
            keys[shift, : len(hashes)] = hashes * in_word
            in_word = in_word & is_letter[shift:]
        return keys
