"""Tests for packed records: round-trip correctness and storage size."""

import numpy as np
import pytest

from levelcast.llm import katz
from levelcast.llm.arrays import sort_hashes
from levelcast.llm.records import (
    _serialize_records,
    _deserialize_records,
    sum_by_key,
    decode_floats,
    collect_records,
    encode_records,
)
from tests.llm.corpora import documents, generate_text

BOUNDARY_VALUES = [
    0,
    255,
    256,
    57_343,
    57_344,
    65_535,
    65_536,
    2_031_615,
    2_031_616,
    2_031_617,
    -1,
    2**63 - 1,
    -(2**63),
]


@pytest.mark.parametrize("repeats", [0, 1, 5])
def test_boundary_values_round_trip(repeats):
    records = np.vstack(
        [np.repeat(BOUNDARY_VALUES, repeats), np.tile(BOUNDARY_VALUES, repeats)]
    )
    assert np.array_equal(_deserialize_records(_serialize_records(records)), records)


def test_large_sorted_ids_compress_to_under_half_a_byte_each():
    ids = 10**12 + np.random.default_rng(0).integers(0, 4, (1, 10_000)).cumsum(axis=1)
    assert len(_serialize_records(ids)) < ids.size / 2


def test_keys_differing_only_in_low_bits_do_not_collide():
    keys = np.random.default_rng(0).choice([*BOUNDARY_VALUES, 1, 2, 2**63 - 2], 500)
    assert np.array_equal(sort_hashes(keys)[0], np.argsort(keys, kind="stable"))
    sums, (distinct_keys, counts) = sum_by_key(
        encode_records([keys], np.ones(500)), 1
    ), np.unique(keys, return_counts=True)
    assert np.array_equal(sums[0], distinct_keys) and np.array_equal(
        decode_floats(sums[1]), counts
    )


def test_completed_batch_is_aggregated_to_one_sum_per_document(spark, monkeypatch):
    corpus_df = documents(spark, [generate_text(0, 2000)])
    record_counts = []
    original_log_probabilities = katz._log_probabilities

    def spy_log_probabilities(*args):
        sums = original_log_probabilities(*args)
        record_counts.append(collect_records(sums, 3).shape[1])
        return sums

    monkeypatch.setattr(katz, "_log_probabilities", spy_log_probabilities)
    model = katz.fit_katz(corpus_df, katz.KatzSettings(order=1, batches=2))
    katz.score_katz(corpus_df, model)
    assert record_counts == [1 + model.levels[0].shards // 2]
