"""Save and load Katz models for reuse across Spark applications."""

from dataclasses import asdict
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelcast.llm.katz import KatzModel, KatzSettings, Level
from levelcast.llm.records import BLOCKS_SCHEMA
from levelcast.llm.vocabulary import Vocabulary
from levelcast.sources.files import SharedPath

_ARRAY_DTYPES = {
    "frequent_contexts": np.int64,
    "discounts": float,
    "frequent_counts": np.int64,
    "frequent_weights": np.int64,
}

# Version of the tables' binary format.
_FORMAT_VERSION = 3


def save_katz(model: KatzModel, path: str) -> None:
    """Write the word counts and tables (partitioned by order and kind) to a new directory, then the metadata."""
    model.vocabulary.counts.write.parquet(f"{path}/words")
    tables = (
        table.withColumn("order", F.lit(order))
        for order, table in enumerate(model.tables, 1)
    )
    reduce(DataFrame.union, tables).write.parquet(
        f"{path}/tables", partitionBy=["order", "kind"]
    )
    levels = [
        {"shards": level.shards}
        | {name: getattr(level, name).tolist() for name in _ARRAY_DTYPES}
        for level in model.levels
    ]
    metadata_path = SharedPath(
        model.vocabulary.counts.sparkSession, f"{path}/model.json"
    )
    metadata_path.write_json(
        {
            "layout": _FORMAT_VERSION,
            "settings": asdict(model.settings),
            "levels": levels,
        },
        indent=None,
    )


def load_katz(spark: SparkSession, path: str) -> KatzModel:
    metadata = (
        SharedPath(spark, f"{path}/model.json").require("language model").read_json()
    )
    if metadata.get("layout") != _FORMAT_VERSION:
        raise ValueError(
            f"the language model in {path} was saved in another layout; fit it again"
        )
    settings = KatzSettings(**metadata["settings"])
    reader = spark.read.schema(f"{BLOCKS_SCHEMA}, order int")
    levels, tables = [], []
    for order, level in enumerate(metadata["levels"], 1):
        contexts, *other_arrays = (
            np.array(level[name], dtype) for name, dtype in _ARRAY_DTYPES.items()
        )
        levels.append(Level(order, level["shards"], pd.Index(contexts), *other_arrays))
        tables.append(
            reader.parquet(f"{path}/tables")
            .where(F.col("order") == order)
            .drop("order")
        )
    vocabulary = Vocabulary.of(
        spark.read.parquet(f"{path}/words"), settings.common_words
    )
    return KatzModel(vocabulary, settings, tuple(levels), tuple(tables))
