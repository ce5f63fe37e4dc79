"""Helpers for building and reading small, synthetic test corpora."""

import random
import re
import string
import zlib

import pyarrow.parquet as pq

from levelcast.sources.scratch import create_local_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Edge cases that commonly break text operators.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "\n\n",
    "x",
    "ÄÖÜ İ ǅ ß",
    "水 😀\u00a0a\u2028b",
    "nul\0byte",
    "12 34",
    "a\vb\fc  d\r\n",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark, texts, num_partitions=3):
    """Create a documents DataFrame from an ID-to-text dictionary, or from a list with IDs starting at 0."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA).repartition(num_partitions)


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random alphabetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    return " ".join(word(int(vocab_size ** rng.random())) for _ in range(num_words))


def word(word_id: int) -> str:
    return "".join("kalemiposu"[int(digit)] for digit in str(word_id))


def tokenize_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_texts_by_id(data_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }


def collect_by_id(df, value_col=None, key="doc_id") -> dict:
    """Collect rows, or one column's values, into a dictionary by ``key``, asserting that keys are unique."""
    records = df.toArrow().to_pylist()
    values_by_id = {row[key]: row[value_col] if value_col else row for row in records}
    assert len(values_by_id) == len(records)
    return values_by_id


def fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds
