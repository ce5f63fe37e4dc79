"""Encode batches of text as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import re
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from levelcast.llm.arrays import lengths_to_offsets, concat_ranges
from levelcast.llm.words import split_bytes, text_slices, utf8_buffers

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Size limit for each task's word cache, in bytes.
_MEMORY_BYTES = 12 << 20


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer definition that is serialized with the tasks, so executors do not need access to the file."""

    definition: str
    encodes_words_apart: bool

    @classmethod
    def read(cls, path: str | None = None) -> "TokenizerFile":
        """Load a tokenizer file, defaulting to the byte-level BPE under the ``TOKENIZER_DIR`` environment variable."""
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text("utf-8")
        return cls(definition, _supports_per_word_encoding(json.loads(definition)))

    def encoder(self) -> "Encoder":
        return (WordEncoder if self.encodes_words_apart else Encoder)(self.definition)


class Encoder:
    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text. No special tokens are added."""
        ids_per_text = [
            self.tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(
            chain.from_iterable(ids_per_text), np.uint32
        ), lengths_to_offsets([len(ids) for ids in ids_per_text])


class WordEncoder(Encoder):
    """Encoder that caches token ids per distinct word, producing the same ids as ``Encoder`` several times faster."""

    def __init__(self, definition: str):
        super().__init__(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.words.nbytes > _MEMORY_BYTES:
            self._forget()
        data, text_offsets = utf8_buffers(texts)
        words, word_starts = split_bytes(data, text_offsets, _word_ends(data))
        num_cached = len(self.words)
        encoded = pa.concat_arrays([self.words, words]).dictionary_encode()
        self.words = encoded.dictionary
        self._learn(self.words[num_cached:])
        word_indices = encoded.indices.to_numpy()[num_cached:]
        token_starts = self.offsets[word_indices]
        token_counts = self.offsets[word_indices + 1] - token_starts
        return (
            self.ids[concat_ranges(token_starts, token_counts)],
            lengths_to_offsets(token_counts)[
                np.searchsorted(word_starts, text_offsets)
            ],
        )

    def _forget(self) -> None:
        self.words, self.ids, self.offsets = (
            pa.array([], pa.large_binary()),
            np.zeros(0, np.uint32),
            lengths_to_offsets([]),
        )

    def _learn(self, words: pa.LargeBinaryArray) -> None:
        word_batches = (
            words[rows].cast(pa.large_string()).to_pylist()
            for rows in text_slices(words, 1 << 16)
        )
        encodings = (
            self.tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0]
            for batch in word_batches
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        end_offsets = np.searchsorted(
            lengths_to_offsets(self.token_bytes[ids]),
            np.cumsum(pc.binary_length(words).to_numpy()),
        )
        self.ids, self.offsets = np.concatenate([self.ids, ids]), np.concatenate(
            [self.offsets, len(self.ids) + end_offsets]
        )


def _supports_per_word_encoding(definition: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer whose tokens never span a ``_word_ends`` boundary."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex"),
            pre_tokenizer.get("add_prefix_space"),
        )
        == ("ByteLevel", True, False)
        and all(
            re.fullmatch(r"[\w<|>/\[\]]+", token["content"], re.ASCII)
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition["added_tokens"]
        )
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that end a word.

    A word ends at a non-whitespace byte followed by a space or newline, or at an ASCII letter followed
    by a comma or full stop.
    """
    is_non_whitespace = (data > ord(" ")) & (data < 0x7F)
    # Among multi-byte characters, only two-byte ones from U+00C0 onwards are guaranteed not to be whitespace.
    is_non_whitespace[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    next_byte = data[1:]
    return (
        is_non_whitespace[:-1] & ((next_byte == ord(" ")) | (next_byte == ord("\n")))
    ) | (is_letter[:-1] & ((next_byte == ord(".")) | (next_byte == ord(","))))
