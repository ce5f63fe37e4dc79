"""Corpus word counts and a unigram language model with add-one (Laplace) smoothing.

Each text is ASCII-lowercased, split on ASCII whitespace and terminated with one end-of-text token.
Words are identified by their 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelcast.llm.arrays import lengths_to_offsets, value_counts
from levelcast.llm.tables import Scratch, store
from levelcast.llm.words import split_on_whitespace, text_chunks, text_slices

END = -1

CHUNK_BYTES = 4 << 20

# Hash words in smaller slices so the intermediate arrays fit in the CPU cache.
_SLICE_BYTES = 1 << 17

COMMON_WORDS = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """A table of every ``word`` and its ``count``, plus the top-N words in descending order of frequency."""

    counts: DataFrame
    tokens: int
    distinct: int
    common_words: np.ndarray
    common_counts: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame, common_words: int) -> "Vocabulary":
        token_count, vocab_size = counts.selectExpr(
            "nvl(sum(count), 0)", "count(*)"
        ).first()
        top_words = (
            counts.orderBy(F.desc("count"), "word").limit(common_words).toArrow()
        )
        return cls(
            counts,
            token_count,
            vocab_size,
            top_words["word"].to_numpy(),
            top_words["count"].to_numpy(),
        )


def count_words(documents: DataFrame, common_words: int = COMMON_WORDS) -> Vocabulary:
    """Count all tokens in the ``text`` column. A null text is treated as empty and yields only the end token."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, CHUNK_BYTES):
            yield pa.record_batch(
                list(value_counts(tokens(chunk["text"])[0])), names=["word", "count"]
            )

    partial_counts = documents.select("text").mapInArrow(
        count_partition, "word bigint, count bigint"
    )
    return Vocabulary.of(
        store(partial_counts.groupBy("word").agg(F.sum("count").alias("count"))),
        common_words,
    )


def add_one_scores(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``base_score`` (log10 probability) per ``doc_id``.

    Common words are looked up map-side, so only rare words are shuffled. Rows with the same ID are
    summed, and rows with a null ID are dropped.
    """
    common_words = vocabulary.common_words
    common_scores = np.append(np.log10(vocabulary.common_counts + 1), 0)

    def score_common_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        common_index = pd.Index(common_words)
        for chunk in text_chunks(batches, CHUNK_BYTES):
            words, counts = tokens(chunk["text"])
            rank = common_index.get_indexer(words)
            offsets = lengths_to_offsets(counts)
            rare_idx = np.flatnonzero(rank < 0)
            rare_words = pa.ListArray.from_arrays(
                np.searchsorted(rare_idx, offsets), words[rare_idx]
            )
            score = np.add.reduceat(common_scores[rank], offsets[:-1])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "tokens": counts,
                    "score": score,
                    "rare": rare_words,
                }
            )

    with Scratch() as scratch:
        schema = "doc_id bigint, tokens bigint, score double, rare array<bigint>"
        scored_docs = scratch.store(
            select_texts_with_id(documents).mapInArrow(score_common_words, schema)
        )
        rare_counts = scored_docs.selectExpr("doc_id", "explode(rare) AS word").join(
            vocabulary.counts, "word"
        )
        partial_scores = scored_docs.selectExpr(
            "doc_id", "tokens", "tokens - size(rare) AS known", "score"
        ).union(rare_counts.selectExpr("doc_id", "0", "1", "log10(count + 1)"))
        log_denominator = math.log10(vocabulary.tokens + vocabulary.distinct + 1)
        base_score = (F.sum("score") - F.sum("tokens") * log_denominator).alias(
            "base_score"
        )
        count_aggs = F.sum("tokens").alias("n_tokens"), F.sum("known").alias("n_known")
        return store(partial_scores.groupBy("doc_id").agg(*count_aggs, base_score))


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    return documents.selectExpr("bigint(doc_id) AS doc_id", "text").where(
        "doc_id IS NOT NULL"
    )


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and the token count of each text."""
    slices = (
        split_on_whitespace(texts[rows]) for rows in text_slices(texts, _SLICE_BYTES)
    )
    hashes, counts = zip(
        *(
            (np.insert(words.hashes(), words.offsets[1:], END), words.counts + 1)
            for words in slices
        )
    )
    return np.concatenate(hashes), np.concatenate(counts)
