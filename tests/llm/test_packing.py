"""Tests for sequence packing, validated by exact round trips to the tokenizer's token IDs."""

import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from levelcast.llm.complements import SumIndex, packing_patterns
from levelcast.llm.packing import (
    ID_TYPE,
    PackingSettings,
    assemble_sequences,
    pack_documents,
)
from levelcast.llm.queries import packed_pieces
from levelcast.llm.tokenizing import TokenizerFile
from levelcast.sources.scratch import create_local_df
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_texts_by_id,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "a",
    "Word",
    "'s",
    "'",
    ".",
    ",",
    "12",
    "é",
    "水",
    "😀",
    "\u00a0",
    "\u0085",
    "\u2003",
]


@pytest.fixture(scope="module")
def token_ids():
    tokenizer = Tokenizer.from_str(TokenizerFile.read().definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return TokenizerFile.read().encoder()


def assert_gapless(pieces, capacity):
    """Assert that sequences are contiguous, within capacity and consecutively numbered, and return their count."""
    end_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert max(end_offsets.values()) <= capacity and sorted(end_offsets) == list(
        range(len(end_offsets))
    )
    return len(end_offsets)


@settings(max_examples=300, database=None, derandomize=True, deadline=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"])).map("".join),
        max_size=4,
    )
)
def test_deduplicated_word_encoding_matches_tokenizer(encoder, token_ids, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == list(map(token_ids, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    ids, _ = (
        TokenizerFile.read(path).encoder().encode(pa.array(["High  WATER, rising."]))
    )
    assert (
        ids.tolist()
        == Tokenizer.from_file(path)
        .encode("High  WATER, rising.", add_special_tokens=False)
        .ids
    )


@settings(max_examples=200, database=None, derandomize=True, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 9) | st.just(10**12)))
def test_patterns_use_each_piece_once_with_at_most_one_half_empty_sequence(histogram):
    used_counts, num_half_empty = Counter(), 0
    for pattern, num_sequences in packing_patterns(histogram, 30):
        size = sum(length * count for length, count in pattern.items())
        assert num_sequences > 0 and size <= 30
        num_half_empty += num_sequences * (size <= 15)
        used_counts.update(
            {length: count * num_sequences for length, count in pattern.items()}
        )
    assert used_counts == histogram and num_half_empty <= 1


def test_exact_complements_use_fewer_sequences_than_best_fit():
    # Best-fit packing would pair the two length-9 pieces and require a third sequence.
    assert packing_patterns({9: 2, 6: 2, 5: 2}, 20) == [({9: 1, 6: 1, 5: 1}, 2)]
    assert packing_patterns({8: 1, 4: 4}, 20) == [({8: 1, 4: 3}, 1), ({4: 1}, 1)]


def test_sum_index_removes_exhausted_lengths():
    index = SumIndex(np.bincount([2, 3, 3, 5, 7, 7, 7], minlength=16))
    assert (index.consume({3: 2, 7: 1}), index.consume({5: 2})) == (1, 0)
    np.testing.assert_array_equal(index.ways, SumIndex(index.stock.copy()).ways)


def test_documents_round_trip_through_packed_sequences(spark, token_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, n) for n in range(40)),
        " a" * 15,
        " a" * 31,
        generate_text(1, 9000),
        *["x"] * 90,
    ]
    packed_df = pack_documents(
        documents(spark, texts).withColumn("length", F.lit("extra")),
        PackingSettings(capacity=16),
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }

    assert assert_gapless(pieces, 16) == len(sequences)
    unpacked_ids = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.piece):
        assert piece.start == len(unpacked_ids[piece.doc_id]) and (
            piece.piece == 0 or piece.length == 16
        )
        sequence = np.frombuffer(sequences[piece.sequence_id], ID_TYPE)
        unpacked_ids[piece.doc_id] += sequence[piece.offset :][: piece.length].tolist()
    assert unpacked_ids == {
        doc_id: [*token_ids(text), 0] for doc_id, text in enumerate(texts)
    }


def test_rows_with_duplicate_or_null_ids_are_separate_documents(spark):
    pieces = pack_documents(
        create_local_df(spark, [(1, "a"), (1, "a"), (None, None)], DOCUMENTS_SCHEMA)
    ).collect()
    assert Counter((piece.doc_id, piece.length) for piece in pieces) == {
        (1, 2): 2,
        (None, 1): 1,
    }
    assert assert_gapless(pieces, 2048) == 1
    assert pack_documents(documents(spark, [])).isEmpty()


def test_packed_pieces_uses_minimum_number_of_sequences(spark, medium_dir, token_ids):
    ids_by_doc = {
        doc_id: np.array([*token_ids(text), 0], ID_TYPE)
        for doc_id, text in read_texts_by_id(medium_dir).items()
    }
    pieces = packed_pieces(spark, medium_dir).collect()

    assert Counter(piece.doc_id for piece in pieces) == {
        doc_id: math.ceil(len(ids) / 2048) for doc_id, ids in ids_by_doc.items()
    }
    assert all(
        piece.ids_crc32
        == zlib.crc32(ids_by_doc[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    assert assert_gapless(pieces, 2048) == math.ceil(
        sum(map(len, ids_by_doc.values())) / 2048
    )
