"""Tests for SimHash grouping, validated against brute-force pairwise comparison."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from levelcast.llm.components import EDGES_SCHEMA, connected_components
from levelcast.llm.queries import near_duplicate_documents
from levelcast.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    compute_fingerprints,
    group_fingerprints,
    near_duplicate_groups,
)
from levelcast.operators.skew import HOT_ROWS
from levelcast.sources.scratch import create_local_df
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    tokenize_on_whitespace,
    read_texts_by_id,
)


def simhash(text):
    words = tokenize_on_whitespace(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(fingerprints, radius):
    ids = np.array(list(fingerprints))
    values = np.array(list(fingerprints.values()), np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= radius
    labels = ids
    while not np.array_equal(
        labels, propagated_labels := np.where(adjacency, labels, ids.max()).min(axis=1)
    ):
        labels = propagated_labels
    return dict(zip(fingerprints, labels.tolist()))


def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "One two",
        "one TWO three",
        "a b c d",
        "a a a a a b",
        generate_text(1, 40_000),
    ]
    actual = collect_by_id(compute_fingerprints(documents(spark, texts)), "fingerprint")
    assert [actual[doc_id] % 2**64 for doc_id in range(len(texts))] == [
        simhash(text) for text in texts
    ]


@pytest.mark.parametrize("radius, tile_rows", [(2, 512), (2, 1), (0, 16), (5, 8)])
def test_grouping_matches_brute_force_for_any_tile_size(spark, radius, tile_rows):
    rng = random.Random(radius)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    for _ in range(1200):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(radius + 3)))
        )
    fingerprints = dict(zip(rng.sample(range(-5000, 5000), len(values)), values))
    signed_rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints.items()
    ]
    fingerprints_df = create_local_df(
        spark, signed_rows, "doc_id bigint, fingerprint bigint"
    ).repartition(3)

    groups_df = group_fingerprints(
        fingerprints_df, SimHashSettings(radius=radius, tile_rows=tile_rows)
    )
    assert collect_by_id(groups_df, "component_id") == find_connected_components(
        fingerprints, radius
    )


def test_components_merge_across_partitions(spark, spark_setting):
    spark_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    path = random.Random(1).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((2000, leaf) for leaf in range(1000, 1500)),
        (7, 7),
        (5000, 5001),
        (5001, 5000),
    ]
    actual = collect_by_id(
        connected_components(
            create_local_df(spark, edges, EDGES_SCHEMA).repartition(5)
        ),
        "target",
        "node",
    )
    assert actual == dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1001, 1500), 2000], 1000
    ) | {5001: 5000}


def test_hot_fingerprint_keys_are_salted(spark, capsys):
    num_duplicates = HOT_ROWS + 10
    fingerprints_df = spark.range(num_duplicates + 2).selectExpr(
        "id AS doc_id", "decode(id, 0, 3L, 1, -1L, 0L) AS fingerprint"
    )
    groups_df = group_fingerprints(fingerprints_df)
    groups_df.explain()
    assert "salt" in capsys.readouterr().out
    assert dict(groups_df.groupBy("component_id").count().collect()) == {
        0: num_duplicates + 1,
        1: 1,
    }


def test_handles_edge_case_rows(spark):
    text = generate_text(1, 5000)
    rows = [
        (9, None),
        (8, ""),
        (7, " "),
        (5, text),
        (5, text),
        (3, f"{text.upper()} extra"),
        (None, "a"),
        (4, "a"),
    ]
    docs_df = create_local_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(["fingerprint", "node"], F.lit("extra"))
    )

    groups_df = near_duplicate_groups(docs_df).select("doc_id", "component_id")
    assert sorted(groups_df.collect()) == [
        (3, 3),
        (4, 4),
        (5, 3),
        (5, 3),
        (7, 7),
        (8, 7),
        (9, 7),
    ]
    assert collect_by_id(drop_near_duplicates(docs_df), "fingerprint") == dict.fromkeys(
        [3, 4, 7], "extra"
    )
    assert near_duplicate_groups(docs_df.limit(0)).isEmpty()


def test_near_duplicate_documents_matches_brute_force(spark, small_dir):
    fingerprints = {
        doc_id: simhash(text) for doc_id, text in read_texts_by_id(small_dir).items()
    }
    expected = {
        doc_id: (f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in find_connected_components(fingerprints, 2).items()
    }
    assert {
        doc_id: tuple(rest)
        for doc_id, *rest in near_duplicate_documents(spark, small_dir).collect()
    } == expected
