"""A distributed n-gram language model with Good-Turing discounting and backoff (Katz, 1987).

    P(word | context) = discounted count / count of the context       if the n-gram is stored
                      = backoff(context) * P(word | shorter context)  otherwise

``backoff`` redistributes the discounted probability mass to unseen words only, so each context's
probabilities sum to 1. At the unigram level, that mass is split among out-of-vocabulary words, whose
number is assumed to equal the vocabulary size.

Each order has a count table and a context weight table, both sharded by context. During scoring, each
token is routed to its context's shard, and then to the shorter context's shard if its n-gram is not
found. To avoid skew from common words, frequent contexts are also partitioned by the following word,
and frequent n-grams are replicated to every shard.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelcast.llm.arrays import (
    gather,
    hash_fields,
    lengths_to_offsets,
    fast_mod,
    sort_hashes,
    value_counts,
)
from levelcast.llm.records import (
    BLOCKS_SCHEMA,
    Parts,
    sum_by_key,
    sum_parts_by_key,
    decode_floats,
    collect_records,
    partition_records,
    map_shards,
    map_blocks,
    encode_records,
)
from levelcast.llm.tables import Scratch, store
from levelcast.llm.vocabulary import (
    CHUNK_BYTES,
    COMMON_WORDS,
    Vocabulary,
    count_words,
    select_texts_with_id,
    tokens,
)
from levelcast.llm.words import text_chunks

SCORES = "doc_id bigint, score double, perplexity double"

# Record kinds and their fields.
COUNTS, FREQUENT_COUNTS = 0, 1  # n-gram; count
WEIGHTS = 2  # count, log10 backoff for each non-frequent context in a shard's COUNTS, in ascending hash order
FREQUENT_MASSES, MASSES = (
    3,
    4,
)  # context; count, discounted counts of its n-grams, their lower-order probabilities
TOKENS = 5  # doc_id, n-gram
SUMS = 6  # doc_id; log10 probability, token count
COUNTS_OF_COUNTS = 7  # count, number of n-grams

# Start-of-text padding token.
_START = 0

_MIN_SHARDS = 16
_MAX_FREQUENT = 1 << 20
_BYTES_PER_TOKEN = 6

# Each shard replica scores up to this many tokens per training token.
_REQUESTS_PER_TOKEN = 2


@dataclass(frozen=True)
class KatzSettings:
    order: int = 3
    # Largest count that is discounted.
    discount_limit: int = 5
    # If set, singleton n-grams longer than this are pruned and all of their mass goes to the backoff.
    longest_singleton: int | None = None
    # Minimum probability mass each context reserves for unseen words, even if none of its counts is discounted.
    reserve: float = 1e-3
    shard_tokens: int = 1_000_000
    # Number of words to dictionary-encode. The dictionary goes to every executor. Saves space; scores are unaffected.
    common_words: int = COMMON_WORDS
    # Shards are processed in this many sequential batches, which reduces peak shuffle space proportionally.
    batches: int = 2


@dataclass(frozen=True)
class Level:
    """Per-order metadata sent to every task. Holds at most ``_MAX_FREQUENT`` frequent contexts and n-grams."""

    order: int
    shards: int
    frequent_contexts: pd.Index
    discounts: np.ndarray | None = None
    frequent_counts: np.ndarray | None = None
    frequent_weights: np.ndarray | None = None

    def home(self, ngrams: np.ndarray, salt: np.ndarray | None = None) -> np.ndarray:
        """Return the shard id of each n-gram. If given, ``salt`` spreads frequent n-grams across all shards."""
        shard_keys = hash_fields(ngrams[:-1])
        # Only a frequent context can have a frequent n-gram.
        frequent_idx = self.with_frequent_context(shard_keys)
        shard_keys[frequent_idx] = keys = hash_fields(
            gather(ngrams[-1:], frequent_idx), gather(shard_keys, frequent_idx)
        )
        if salt is not None:
            salted_idx = frequent_idx.compress(
                self._frequent_keys.get_indexer(keys) >= 0
            )
            shard_keys[salted_idx] = gather(salt, salted_idx)
        return fast_mod(shard_keys, self.shards)

    def with_frequent_context(self, contexts: np.ndarray) -> np.ndarray:
        """Return the indices of frequent contexts. A cheap prefilter on the low hash bits avoids most lookups."""
        low_bits = (16 << len(self.frequent_contexts).bit_length()) - 1
        prefilter = np.zeros(low_bits + 1, bool)
        prefilter[self.frequent_contexts.to_numpy() & low_bits] = True
        candidates = np.flatnonzero(gather(prefilter, contexts & low_bits))
        return candidates.compress(
            self.frequent_contexts.get_indexer(gather(contexts, candidates)) >= 0
        )

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        return (
            counts
            * self.discounts[np.minimum(counts, len(self.discounts)).astype(int) - 1]
        )

    @cached_property
    def _frequent_keys(self) -> pd.Index:
        return pd.Index(hash_fields(self.frequent_counts[:-1])).unique()


@dataclass(frozen=True)
class KatzModel:
    """A fitted model with one level and one table of ``COUNTS`` and ``WEIGHTS`` per order, starting at 1."""

    vocabulary: Vocabulary
    settings: KatzSettings
    levels: tuple[Level, ...] = ()
    tables: tuple[DataFrame, ...] = ()


def fit_katz(
    documents: DataFrame, settings: KatzSettings = KatzSettings()
) -> KatzModel:
    """Fit a model on each row's full ``text``, tokenized by ``vocabulary``. Rows are not deduplicated."""
    model = KatzModel(count_words(documents, settings.common_words), settings)
    for _ in range(settings.order):
        level, counts = _count(documents.select("text"), model)
        level, weights = _normalise(counts, level, model)
        table = _filter_by_kind(counts, COUNTS).unionByName(
            _filter_by_kind(weights, WEIGHTS)
        )
        model = replace(
            model, levels=(*model.levels, level), tables=(*model.tables, table)
        )
    return model


def score_katz(documents: DataFrame, model: KatzModel) -> DataFrame:
    """Return the log10 probability (``score``) and per-token ``perplexity`` of the full ``text`` per ``doc_id``.

    Scores are always finite: null or blank text is a single end token, and unknown words get a small
    probability. A model fitted on no text assigns probability 1 to every token. Rows with the same id
    are summed, rows with a null id are dropped, and other columns are ignored.
    """
    texts = select_texts_with_id(documents)
    top_level = model.levels[-1]
    num_batches = model.settings.batches
    codec = _WordCodec(model.vocabulary.common_words)
    # Replicate each shard when the corpus to score is larger than the training corpus.
    num_bytes = texts.selectExpr("nvl(sum(nvl(octet_length(text), 0) + 1), 1)").first()[
        0
    ]
    copies = math.ceil(
        num_bytes
        / (
            _BYTES_PER_TOKEN
            * _REQUESTS_PER_TOKEN
            * top_level.shards
            * model.settings.shard_tokens
        )
    )

    def route_tokens(
        batch_idx: int, record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(record_batches, CHUNK_BYTES):
            ngrams, counts = codec.ngrams(chunk["text"], top_level.order)
            records = np.vstack([np.repeat(chunk["doc_id"].to_numpy(), counts), ngrams])
            shards = _assign_shard_replicas(records, top_level, copies)
            in_batch = np.flatnonzero(
                fast_mod(shards // copies, num_batches) == batch_idx
            )
            yield partition_records(TOKENS, gather(records, in_batch), shards[in_batch])

    with Scratch() as scratch:
        requests = [
            texts.mapInArrow(partial(route_tokens, i), BLOCKS_SCHEMA)
            for i in range(num_batches)
        ]
        sums = _log_probabilities(requests, top_level.order, model, copies, scratch)
        return store(map_shards(sums, _document_scores, SCORES))


def good_turing_discounts(
    counts_of_counts: Mapping[int, int], limit: int
) -> np.ndarray:
    """Return Katz's discount ratios for counts from 1 to ``limit``, followed by 1 for all larger counts.

    The limit is lowered if the counts of counts are too noisy to give ratios between 0 and 1.
    If no limit works, e.g. on a tiny corpus, fall back to an absolute discount of 0.5.
    """
    for cutoff in range(limit, 1, -1):
        freqs = np.array(
            [counts_of_counts.get(count, 0) for count in range(1, cutoff + 2)], float
        )
        if freqs.all() and (correction := (cutoff + 1) * freqs[-1] / freqs[0]) < 1:
            counts = np.arange(1, cutoff + 1)
            ratios = ((counts + 1) * freqs[1:] / (counts * freqs[:-1]) - correction) / (
                1 - correction
            )
            if ((ratios > 0) & (ratios <= 1)).all():
                return np.append(ratios, 1)
    return np.append(1 - 0.5 / np.arange(1, limit + 1), 1)


class _WordCodec:
    """Encodes common words by rank, which compresses well, and all other words by hash."""

    def __init__(self, common_words: np.ndarray):
        self.common = pd.Index(common_words)

    def of(self, words: np.ndarray) -> np.ndarray:
        rank = self.common.get_indexer(words)
        return np.where(rank >= 0, rank + _START + 1, words)

    def ngrams(self, texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram ending at each token and the token count of each text."""
        words, counts = tokens(texts)
        ngrams = np.empty((order, len(words)), np.int64)
        ngrams[-1] = self.of(words)
        for position in reversed(range(order - 1)):
            ngrams[position, 1:] = ngrams[position + 1, :-1]
            ngrams[position, lengths_to_offsets(counts)[:-1]] = _START
        return ngrams, counts


class _Shard:
    """In-memory lookup tables for one shard of one n-gram order."""

    def __init__(self, level: Level, parts: Mapping[int, list[np.ndarray]]):
        counts = np.hstack([level.frequent_counts, *parts[COUNTS]])
        context = hash_fields(counts[:-2])
        self.discounted = _table(
            hash_fields(counts[-2:-1], context),
            [level.discounted(decode_floats(counts[-1]))],
            missing=[0],
        )
        local_keys, _ = value_counts(context[level.frequent_counts.shape[1] :])
        contexts = np.concatenate(
            [
                level.frequent_weights[0],
                np.delete(local_keys, level.with_frequent_context(local_keys)),
            ]
        )
        weights = np.hstack([level.frequent_weights[1:], *parts[WEIGHTS]])
        self.weights = _table(contexts, decode_floats(weights), missing=[1, 0])

    def look_up(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's probability (0 if not stored) and the log10 backoff weight of its context."""
        context = hash_fields(ngrams[:-1])
        (discounted,), (total, backoff) = self.discounted(
            hash_fields(ngrams[-1:], context)
        ), self.weights(context)
        return discounted / total, backoff


def _table(
    keys: np.ndarray, values: np.ndarray | list, missing: list[float]
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a lookup function that probes hashes in ascending order, for sequential rather than random access."""
    key_order, sorted_keys = sort_hashes(keys)
    sorted_keys = np.append(sorted_keys, np.iinfo(np.int64).max)
    columns = np.column_stack([gather(np.asarray(values), key_order), missing])

    def look_up(queries: np.ndarray) -> np.ndarray:
        query_order, sorted_queries = sort_hashes(queries)
        positions = sorted_keys.searchsorted(sorted_queries)
        rows = np.empty(len(queries), np.int64)
        rows[query_order] = np.where(
            gather(sorted_keys, positions) == sorted_queries,
            positions,
            len(sorted_keys) - 1,
        )
        return gather(columns, rows)

    return look_up


def _filter_by_kind(blocks: DataFrame, kind: int) -> DataFrame:
    return blocks.where(F.col("kind") == kind)


def _split_into_batches(
    blocks: DataFrame, batches: int, copies: int = 1
) -> list[DataFrame]:
    """Split blocks into batches, keeping each shard and all of its replicas together."""
    return [
        blocks.where(f"shard DIV {copies} % {batches} = {batch}")
        for batch in range(batches)
    ]


def _lookup_by_shard(
    table: DataFrame,
    level: Level,
    requests: DataFrame,
    handler: Callable,
    copies: int = 1,
) -> DataFrame:
    """Co-partition ``requests`` with ``table`` and call ``handler`` with each shard and each block of its requests."""

    def process_shard(_: int, parts: Parts) -> Iterator[pa.RecordBatch]:
        table_parts = {COUNTS: [], WEIGHTS: []}
        shard = None
        for kind, records in parts:
            if kind in table_parts:
                table_parts[kind].append(records)
            else:
                shard = shard or _Shard(level, table_parts)
                yield from handler(shard, records)

    table = table.withColumn(
        "shard",
        F.expr(f"explode(sequence(shard * {copies}, (shard + 1) * {copies} - 1))"),
    )
    return map_shards(table.unionByName(requests), process_shard)


def _count(texts: DataFrame, model: KatzModel) -> tuple[Level, DataFrame]:
    """Count the n-grams of the next order and compute their discounts."""
    settings = model.settings
    vocabulary = model.vocabulary
    order = len(model.levels) + 1
    num_shards = max(math.ceil(vocabulary.tokens / settings.shard_tokens), _MIN_SHARDS)
    start_context = np.full((order - 1, 1), _START)
    frequent = np.hstack(
        [
            start_context,
            *(lower_level.frequent_counts[:-1] for lower_level in model.levels[-1:]),
        ]
    )
    level = Level(order, num_shards, pd.Index(hash_fields(frequent)).unique())
    codec = _WordCodec(vocabulary.common_words)

    def partition_word_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = encode_records(
                [codec.of(batch["word"].to_numpy())], batch["count"].to_numpy()
            )
            yield partition_records(COUNTS, records, level.home(records[:-1]))

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, CHUNK_BYTES):
            ngrams, _ = codec.ngrams(chunk["text"], order)
            records = sum_by_key(
                encode_records(ngrams, np.ones(ngrams.shape[1])), order
            )
            yield partition_records(COUNTS, records, level.home(records[:-1]))

    blocks = (
        texts.mapInArrow(count_ngrams, BLOCKS_SCHEMA)
        if order > 1
        else vocabulary.counts.mapInArrow(partition_word_counts, BLOCKS_SCHEMA)
    )
    frequent_above = vocabulary.tokens / min(16 * num_shards, _MAX_FREQUENT)
    counts = store(
        map_shards(blocks, partial(_merge_counts, level, settings, frequent_above)),
        ["kind"],
    )
    histogram = map_blocks(
        _filter_by_kind(counts, COUNTS_OF_COUNTS),
        _counts_of_counts_to_batches,
        "count bigint, ngrams bigint",
    )
    discounts = good_turing_discounts(
        dict(histogram.groupBy("count").sum("ngrams").collect()),
        settings.discount_limit,
    )
    frequent_counts = collect_records(
        _filter_by_kind(counts, FREQUENT_COUNTS), order + 1
    )
    return (
        replace(
            level,
            discounts=discounts * (1 - settings.reserve),
            frequent_counts=frequent_counts,
        ),
        counts,
    )


def _merge_counts(
    level: Level,
    settings: KatzSettings,
    frequent_above: float,
    shard: int,
    parts: Parts,
) -> Iterator[pa.RecordBatch]:
    records = sum_parts_by_key((part for _, part in parts), level.order)
    counts = decode_floats(records[-1])
    small_counts = counts[counts <= settings.discount_limit + 1].astype(np.int64)
    yield partition_records(
        COUNTS_OF_COUNTS, np.vstack(value_counts(small_counts)), shard
    )

    is_stored = counts > (
        settings.longest_singleton is not None
        and level.order > settings.longest_singleton
    )
    stored = records.compress(is_stored, axis=1)
    yield partition_records(
        COUNTS, gather(stored, _argsort_by_prefix(stored[:-1])), shard
    )
    yield partition_records(
        FREQUENT_COUNTS,
        stored.compress(decode_floats(stored[-1]) > frequent_above, axis=1),
        shard,
    )

    # Pruned n-grams still contribute to their context's total count.
    if not is_stored.all():
        context_idx, contexts = pd.factorize(hash_fields(records[:-2]))
        is_needed = (np.bincount(context_idx, is_stored) > 0) | (
            level.frequent_contexts.get_indexer(contexts) >= 0
        )
        contexts = contexts[is_needed]
        pruned = np.bincount(context_idx, counts * ~is_stored)[is_needed]
        yield partition_records(
            MASSES,
            encode_records([contexts], pruned, 0 * pruned, 0 * pruned),
            contexts % level.shards,
        )


def _argsort_by_prefix(ngrams: np.ndarray) -> np.ndarray:
    """Return indices that sort n-grams by their first two word codes, rare words last, to improve compression."""
    words = ngrams[:2].view(np.uint64)
    ranks = np.minimum(words, words & (1 << 19) - 1 | 1 << 19).view(np.int64)
    return sort_hashes(ranks[0] << 43 | ranks[-1] << 23)[0]


def _counts_of_counts_to_batches(_: int, parts: Parts) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch(list(records), names=["count", "ngrams"])
        for _, records in parts
    )


def _normalise(
    counts: DataFrame, level: Level, model: KatzModel
) -> tuple[Level, DataFrame]:
    """Compute backoff weights: each context's leftover mass divided by the lower-order mass of its unseen words."""
    lower_level = model.levels[-1] if model.levels else None

    def sum_masses(
        shard: _Shard | None, records: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        discounted = level.discounted(decode_floats(records[-1]))
        lower_probs = shard.look_up(records[1:-1])[0] if shard else 0 * discounted
        sums = sum_by_key(
            encode_records(
                [hash_fields(records[:-2])],
                decode_floats(records[-1]),
                discounted,
                lower_probs,
            ),
            1,
        )
        yield partition_records(MASSES, sums, fast_mod(sums[0], level.shards))

    def route_to_lower_order(_: int, parts: Parts) -> Iterator[pa.RecordBatch]:
        for _, records in parts:
            if lower_level:
                yield partition_records(
                    TOKENS,
                    records,
                    lower_level.home(records[1:-1], salt=hash_fields(records[:-2])),
                )
            else:
                yield from sum_masses(None, records)

    def compute_weights(shard: int, parts: Parts) -> Iterator[pa.RecordBatch]:
        sums = sum_parts_by_key((part for _, part in parts), 1)
        frequent = level.with_frequent_context(sums[0])
        yield partition_records(
            WEIGHTS, _backoff_weights(np.delete(sums, frequent, axis=1))[1:], shard
        )
        # Frequent contexts have n-grams in every batch, so their weights are computed after the last batch.
        yield partition_records(FREQUENT_MASSES, gather(sums, frequent), shard)

    batch_weights = []
    for batch in _split_into_batches(
        counts, model.settings.batches if level.order == model.settings.order else 1
    ):
        routed = map_blocks(_filter_by_kind(batch, COUNTS), route_to_lower_order)
        masses = (
            _lookup_by_shard(model.tables[-1], lower_level, routed, sum_masses)
            if lower_level
            else routed
        )
        batch_weights.append(
            store(
                map_shards(
                    masses.unionByName(_filter_by_kind(batch, MASSES)), compute_weights
                ),
                ["kind"],
            )
        )
    weights = reduce(DataFrame.union, batch_weights)
    frequent_masses = sum_by_key(
        collect_records(_filter_by_kind(weights, FREQUENT_MASSES), 4), 1
    )
    return replace(level, frequent_weights=_backoff_weights(frequent_masses)), weights


def _backoff_weights(masses: np.ndarray) -> np.ndarray:
    """Return a (context, count, log10 backoff weight) record for each context."""
    total, discounted, lower_mass = decode_floats(masses[1:])
    return encode_records(
        masses[:1], total, np.log10((1 - discounted / total) / (1 - lower_mass))
    )


def _assign_shard_replicas(
    records: np.ndarray, level: Level, copies: int
) -> np.ndarray:
    """Return the id of the shard replica that serves each ``TOKENS`` record."""
    doc_hashes = hash_fields(records[:1])
    return level.home(records[1:], salt=doc_hashes) * copies + fast_mod(
        doc_hashes >> 32, copies
    )


def _log_probabilities(
    sent: list[DataFrame], order: int, model: KatzModel, copies: int, scratch: Scratch
) -> DataFrame:
    """Return the log10 probability ``SUMS`` of each batch's tokens, recursively backing off to lower orders."""
    level = model.levels[order - 1]
    lower_level = model.levels[order - 2] if order > 1 else None
    oov_log_prob = -math.log10(max(model.vocabulary.distinct, 1))

    def score_tokens(shard: _Shard, records: np.ndarray) -> Iterator[pa.RecordBatch]:
        probability, backoff = shard.look_up(records[1:])
        is_stored = probability > 0
        log_probs = np.log10(
            probability,
            where=is_stored,
            out=backoff if lower_level else backoff + oov_log_prob,
        )
        sums = sum_by_key(
            encode_records(records[:1], log_probs, is_stored | (lower_level is None)), 1
        )
        yield partition_records(
            SUMS, sums, hash_fields(sums[:1]) % (level.shards * copies)
        )
        if lower_level:
            backoff_records = np.delete(records.compress(~is_stored, axis=1), 1, axis=0)
            yield partition_records(
                TOKENS,
                backoff_records,
                _assign_shard_replicas(backoff_records, lower_level, copies),
            )

    def score_batch(table: DataFrame, requests: DataFrame) -> DataFrame:
        results = _lookup_by_shard(table, level, requests, score_tokens, copies)
        if order < model.settings.order or requests is sent[-1]:
            return scratch.store(results, ["kind"])
        # Each document has a partial sum from nearly every shard. Merge them to free space for the next batch.
        with Scratch() as batch_scratch:
            results = batch_scratch.store(results, ["kind"])
            sums = map_shards(_filter_by_kind(results, SUMS), _merge_sums)
            return scratch.store(
                _filter_by_kind(results, TOKENS).unionByName(sums), ["kind"]
            )

    scored = reduce(
        DataFrame.union,
        map(score_batch, _split_into_batches(model.tables[order - 1], len(sent)), sent),
    )
    if not lower_level:
        return scored
    unseen = _split_into_batches(
        _filter_by_kind(scored, TOKENS),
        len(sent) if lower_level.order > 1 else 1,
        copies,
    )
    return _filter_by_kind(scored, SUMS).union(
        _log_probabilities(unseen, order - 1, model, copies, scratch)
    )


def _merge_sums(shard: int, parts: Parts) -> Iterator[pa.RecordBatch]:
    yield partition_records(
        SUMS, sum_parts_by_key((part for _, part in parts), 1), shard
    )


def _document_scores(_: int, parts: Parts) -> Iterator[pa.RecordBatch]:
    sums = sum_parts_by_key((part for _, part in parts), 1)
    score, num_tokens = decode_floats(sums[1:])
    yield pa.record_batch(
        {"doc_id": sums[0], "score": score, "perplexity": 10 ** (-score / num_tokens)}
    )
