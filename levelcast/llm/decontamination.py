"""Detect benchmark items in training documents using BM25 retrieval followed by overlap verification.

Items are indexed, and each document passage is a query. Passages overlap by 50%, and long items are
indexed in segments of half a passage, so a copied segment always falls within a single passage.
Documents are searched map-side, and only the detected leaks are shuffled.

Retrieval has no false negatives. Every leak shares an n-gram with its item, so a query uses the passage's
words covered by an indexed n-gram, and a segment's threshold is the score of its lowest-weight n-gram.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelcast.llm.arrays import (
    hash_fields,
    lengths_to_offsets,
    owners,
    split_by_budget,
    concat_ranges,
    value_counts,
)
from levelcast.llm.tables import Scratch, store, unpack_row, pack_row
from levelcast.llm.wand import BlockMaxIndex
from levelcast.llm.words import extract_words, text_chunks
from levelcast.sources.scratch import create_local_df

LEAKS_SCHEMA = (
    "doc_id bigint, item_id bigint, bm25_score double, question_overlap double, answer_overlap double, "
    "shared_words bigint"
)

# Lowers thresholds slightly so that floating-point summation order cannot cause a missed match.
_ROUNDING_FACTOR = 1 - 1e-9


@dataclass(frozen=True)
class DecontaminationSettings:
    segment_words: int = 64
    k1: float = 1.2
    b: float = 0.75
    # N-gram size. An item's word counts as shared if it is part of an n-gram that also occurs in the document.
    run_words: int = 5
    # A leak must share this fraction of the question or the answer, and this many words (or the whole item).
    min_overlap: float = 0.5
    min_shared_words: int = 10
    # Sharing this many words counts as a leak regardless of item length.
    sure_shared_words: int = 32
    # Word limit per index, which is sent to every executor. Larger benchmarks need extra passes over the documents.
    max_index_words: int = 1_000_000


def to_question_answer_pairs(items: DataFrame) -> DataFrame:
    """Split each ``text`` into a completion task: the last sentence is the ``answer``, the rest the ``question``."""
    question = r"regexp_extract(text, r'(?s)\A(.*[.!?\n])\s+\S', 1)"
    return items.selectExpr(
        "item_id", "text", f"coalesce(nullif({question}, ''), text) AS question"
    ).selectExpr(
        "item_id", "question", "substring(text, length(question) + 1) AS answer"
    )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return a ``LEAKS_SCHEMA`` row for each document and each of ``items(item_id, question, answer)`` it contains.

    Matching ignores case, punctuation and whitespace. Null texts, questions and answers are treated as empty,
    and an empty part has zero overlap. Items shorter than ``run_words`` words never match. Items are
    deduplicated but documents are not. Null ids are passed through, and other columns are ignored.
    """
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    leaks = create_local_df(documents.sparkSession, [], LEAKS_SCHEMA)
    for pass_idx, searcher in enumerate(_build_searchers(items, settings)):
        # A query plan keeps a reference to its index, so materialise each pass before planning the next.
        leaks = (store(leaks) if pass_idx else leaks).unionByName(
            texts.mapInArrow(searcher.leaks, LEAKS_SCHEMA)
        )
    return leaks


def flag_contaminated(
    documents: DataFrame,
    items: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Add a ``contaminated`` flag, a ``leaked_items`` count and the metrics of the longest leak to each row.

    Rows with the same ``doc_id``, including null, get the same result. Other columns are preserved unless
    their names collide with an output column. If ``items`` is empty, no rows are flagged.
    """
    leak_cols = ["item_id", "bm25_score", "question_overlap", "answer_overlap"]
    longest_leak = F.max(F.struct("shared_words", -F.col("item_id"), *leak_cols)).alias(
        "longest"
    )
    leaks = find_leaks(documents, items, settings)
    leaks_by_doc = store(
        leaks.groupBy("doc_id").agg(
            F.count_distinct("item_id").alias("leaked_items"), longest_leak
        )
    )
    return unpack_row(
        documents.select(pack_row(documents)).join(
            leaks_by_doc, F.expr("row.doc_id <=> doc_id"), "left"
        ),
        contaminated=F.col("longest").isNotNull(),
        leaked_items=F.expr("nvl(leaked_items, 0)"),
        **{name: F.col("longest")[name] for name in leak_cols},
    )


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving the input schema."""
    flagged_ids = store(
        find_leaks(documents, items, settings).select("doc_id").distinct()
    )
    return documents.join(
        flagged_ids, documents["doc_id"].eqNullSafe(flagged_ids["doc_id"]), "left_anti"
    )


def _build_searchers(
    items: DataFrame, settings: DecontaminationSettings
) -> Iterator["_Searcher"]:
    """Yield size-bounded searchers. All use benchmark-wide statistics, so sharding does not affect scores."""
    texts = items.selectExpr(
        "bigint(item_id) AS item_id",
        "question",
        "concat_ws(' ', question, answer) AS text",
    )
    with Scratch() as scratch:
        tokenized = texts.distinct().mapInArrow(
            _tokenize_items,
            "item_id bigint, question_words bigint, words array<bigint>",
        )
        valid_items = scratch.store(
            tokenized.where(f"size(words) >= {settings.run_words}")
        )
        num_items, num_words, num_segments = valid_items.selectExpr(
            "count(*)",
            "nvl(sum(size(words)), 0)",
            f"sum(ceil(size(words) / {settings.segment_words}))",
        ).first()
        num_shards = math.ceil(num_words / settings.max_index_words)
        for shard in range(num_shards):
            in_shard = F.expr(f"pmod(xxhash64(item_id, words), {num_shards}) = {shard}")
            idf = (
                valid_items.select(
                    F.explode(F.array_distinct("words")).alias("word"),
                    in_shard.alias("own"),
                )
                .groupBy("word")
                .agg(
                    F.expr(f"ln(({num_items} + 1) / (count(*) + 0.5D)) AS idf"),
                    F.bool_or("own").alias("own"),
                )
                .where("own")
            )
            if (shard_items := valid_items.where(in_shard).toArrow()).num_rows:
                yield _Searcher(
                    shard_items, idf.toArrow(), num_words / num_segments, settings
                )


def _tokenize_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        words = extract_words(chunk["text"])
        yield pa.record_batch(
            {
                "item_id": chunk["item_id"],
                "question_words": extract_words(chunk["question"]).counts,
                "words": pa.ListArray.from_arrays(words.offsets, words.hashes()),
            }
        )


class _Searcher:
    """A BM25 index over one shard of items, plus the data needed to verify candidate matches."""

    def __init__(
        self,
        items: pa.Table,
        idf: pa.Table,
        mean_length: float,
        settings: DecontaminationSettings,
    ):
        # Items of similar length have similar weights, so sorting by length keeps the block-max bounds tight.
        items = items.take(pc.sort_indices(pc.list_value_length(items["words"])))
        self.settings = settings
        self.item_ids = items["item_id"].combine_chunks()
        self.question_words = items["question_words"].to_numpy()
        self.lengths = pc.list_value_length(items["words"]).to_numpy().astype(np.int64)
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        self.vocabulary = pd.Index(idf["word"].to_numpy())
        terms = self.vocabulary.get_indexer(pc.list_flatten(items["words"]).to_numpy())
        item = owners(self.lengths)

        segment_counts = -(-self.lengths // settings.segment_words)
        segment_in_item = (
            (np.arange(len(terms)) - self.starts[item])
            * segment_counts[item]
            // self.lengths[item]
        )
        self.segment_item = owners(segment_counts)
        segment = lengths_to_offsets(segment_counts)[item] + segment_in_item

        starts, hashes = _hash_ngrams(terms, item, settings.run_words)
        self.run_at = np.full(len(terms), -1)
        self.run_at[starts], self.runs = pd.Index(hashes).factorize()
        self.index, self.thresholds = self._index(
            terms, segment, starts, idf["idf"].to_numpy(), mean_length
        )

    def leaks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, 1 << 20):
            words = extract_words(chunk["text"])
            terms, doc_ngrams = self._known_runs(
                self.vocabulary.get_indexer(words.hashes()), words.text_numbers()
            )
            for matches in self._verify(
                self._retrieve(terms, words.counts), doc_ngrams
            ):
                doc_ids = chunk["doc_id"].take(matches.pop("text"))
                item_ids = self.item_ids.take(matches.pop("item"))
                yield pa.record_batch(
                    {"doc_id": doc_ids, "item_id": item_ids, **matches}
                )

    def _index(
        self,
        terms: np.ndarray,
        segment: np.ndarray,
        ngram_starts: np.ndarray,
        idf: np.ndarray,
        mean_length: float,
    ) -> tuple[BlockMaxIndex, np.ndarray]:
        """Return a threshold-normalised BM25 index and each segment's threshold as a fraction of its total score."""
        k1, b = self.settings.k1, self.settings.b
        length_norm = k1 * (1 - b + b * np.bincount(segment) / mean_length)
        pairs, posting, term_freq = np.unique(
            segment * len(idf) + terms, return_inverse=True, return_counts=True
        )
        segment, terms = np.divmod(pairs, len(idf))
        weights = idf[terms] * term_freq * (k1 + 1) / (term_freq + length_norm[segment])
        weights /= np.bincount(segment, weights)[segment]

        # Assign each n-gram to the segment of its middle word, and score only its distinct words in that segment.
        ngrams = np.sort(
            posting[ngram_starts[:, None] + np.arange(self.settings.run_words)]
        )
        ngram_segment = segment[ngrams[:, self.settings.run_words // 2]]
        is_scored = (segment[ngrams] == ngram_segment[:, None]) & (
            np.diff(ngrams, prepend=-1) != 0
        )
        thresholds = np.ones(len(length_norm))
        np.minimum.at(
            thresholds,
            ngram_segment,
            (weights[ngrams] * is_scored).sum(axis=1) * _ROUNDING_FACTOR,
        )
        return (
            BlockMaxIndex.build(terms, segment, weights / thresholds[segment]),
            thresholds,
        )

    def _known_runs(
        self, terms: np.ndarray, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the terms, masked to -1 outside indexed n-grams, and the distinct matching (text, n-gram) pairs."""
        starts, hashes = _hash_ngrams(terms, text_indices, self.settings.run_words)
        ngram_ids = self.runs.get_indexer(hashes)
        starts = starts[ngram_ids >= 0]
        ngram_ids = ngram_ids[ngram_ids >= 0]
        in_ngram = np.zeros(len(terms), bool)
        in_ngram[starts[:, None] + np.arange(self.settings.run_words)] = True
        return (
            np.where(in_ngram, terms, -1),
            value_counts((text_indices[starts] << 32) + ngram_ids)[0],
        )

    def _retrieve(
        self, terms: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the (text, item) pairs where a passage reaches a segment's threshold, with their best scores."""
        stride = self.settings.segment_words
        passage_counts = np.maximum(-(-word_counts // stride) - 1, 1)
        positions = np.flatnonzero(terms >= 0)
        doc = owners(word_counts)[positions]
        stride_idx = (positions - lengths_to_offsets(word_counts)[doc]) // stride
        passage = lengths_to_offsets(passage_counts)[doc] + np.clip(
            [stride_idx - 1, stride_idx], 0, passage_counts[doc] - 1
        )
        pairs, _ = value_counts((passage << 32) + terms[positions])
        empty_hits = np.zeros((3, 0), np.int64)
        hits = self.index.search(pairs >> 32, pairs & 0xFFFFFFFF, 1)
        passage, segment, score = map(np.concatenate, zip(empty_hits, *hits))
        pair_idx, pairs = pd.factorize(
            (owners(passage_counts)[passage] << 32) + self.segment_item[segment]
        )
        best_scores = np.zeros(len(pairs))
        np.maximum.at(
            best_scores, pair_idx, np.minimum(score * self.thresholds[segment], 1)
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, best_scores

    def _verify(
        self, candidates: tuple[np.ndarray, ...], doc_ngrams: np.ndarray
    ) -> Iterator[dict]:
        """Yield the candidate pairs with enough question or answer overlap to count as leaks."""
        settings = self.settings
        eligible = np.flatnonzero(np.isin(candidates[0], doc_ngrams >> 32))
        for start, end in split_by_budget(
            self.lengths[candidates[1][eligible]], 1 << 20
        ):
            doc, item, score = (column[eligible[start:end]] for column in candidates)
            length = self.lengths[item]
            question_length = self.question_words[item]
            pair_idx = owners(length)
            positions = concat_ranges(self.starts[item], length)
            ngram_in_doc = np.isin(
                (doc[pair_idx] << 32) + self.run_at[positions], doc_ngrams
            )
            is_shared = (
                np.convolve(ngram_in_doc, np.ones(settings.run_words))[: len(pair_idx)]
                > 0
            )
            in_question = positions < (self.starts[item] + question_length)[pair_idx]
            shared = np.bincount(pair_idx[is_shared], minlength=len(item))
            shared_in_question = np.bincount(
                pair_idx[is_shared & in_question], minlength=len(item)
            )
            q_overlap = shared_in_question / np.maximum(question_length, 1)
            a_overlap = (shared - shared_in_question) / np.maximum(
                length - question_length, 1
            )
            is_leak = (np.maximum(q_overlap, a_overlap) >= settings.min_overlap) | (
                shared >= settings.sure_shared_words
            )
            is_leak &= shared >= np.minimum(settings.min_shared_words, length)
            metrics = {
                "bm25_score": score,
                "question_overlap": q_overlap,
                "answer_overlap": a_overlap,
            }
            columns = {"text": doc, "item": item, **metrics, "shared_words": shared}
            yield {name: column[is_leak] for name, column in columns.items()}


def _hash_ngrams(
    terms: np.ndarray, text_indices: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and hashes of all n-grams of indexed words that lie within a single text."""
    starts = np.flatnonzero(terms[: max(len(terms) - n + 1, 0)] >= 0)
    for offset in range(1, n):
        starts = starts[terms[starts + offset] >= 0]
    starts = starts[text_indices[starts] == text_indices[starts + n - 1]]
    return starts, hash_fields(terms[starts + np.arange(n)[:, None]])
