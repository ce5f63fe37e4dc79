"""Save and load language profiles, quality models, blocklists and vector indexes across Spark applications.

Each artifact is written to a new directory: its tables as Parquet first, then a JSON summary that also
serves as the completion marker. Language models are handled separately in ``katz_store``.
"""

from dataclasses import asdict
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from levelcast.llm.centroids import CentroidGraph
from levelcast.llm.language import LanguageProfiles, ProfileSettings
from levelcast.llm.neighbours import IndexSettings, Router, VectorIndex
from levelcast.llm.quality import QualityModel, QualitySettings
from levelcast.llm.urls import Blocklist
from levelcast.sources.files import SharedPath


def save_profiles(spark: SparkSession, profiles: LanguageProfiles, path: str) -> None:
    _save_artifact(spark, path, "profiles", asdict(profiles))


def load_profiles(spark: SparkSession, path: str) -> LanguageProfiles:
    summary = _load_summary(spark, path, "profiles")
    return LanguageProfiles(summary["ngrams"], ProfileSettings(**summary["settings"]))


def save_quality(spark: SparkSession, model: QualityModel, path: str) -> None:
    """Save a quality model, writing only its non-zero weights."""
    slots = np.flatnonzero(model.weights)
    summary = {
        "settings": asdict(model.settings),
        "slots": slots.tolist(),
        "weights": model.weights[slots].tolist(),
    }
    _save_artifact(spark, path, "quality", summary)


def load_quality(spark: SparkSession, path: str) -> QualityModel:
    summary = _load_summary(spark, path, "quality")
    settings = QualitySettings(**summary["settings"])
    weights = np.zeros(settings.slots)
    weights[summary["slots"]] = summary["weights"]
    return QualityModel(weights, settings)


def save_blocklist(spark: SparkSession, blocklist: Blocklist, path: str) -> None:
    summary = {"block_count": blocklist.block_count}
    _save_artifact(
        spark, path, "blocklist", summary, urls=blocklist.urls, blocks=blocklist.blocks
    )


def load_blocklist(spark: SparkSession, path: str) -> Blocklist:
    block_count = _load_summary(spark, path, "blocklist")["block_count"]
    return Blocklist(
        spark.read.parquet(f"{path}/urls"),
        spark.read.parquet(f"{path}/blocks"),
        block_count,
    )


def save_index(spark: SparkSession, index: VectorIndex, path: str) -> None:
    """Save a vector index. The graph is omitted because it is rebuilt from the centroids on load."""
    router = index.router
    arrays = {
        "centroids": router.graph.centroids,
        "residents": router.residents,
        "list_sizes": index.list_sizes,
    }
    scalars = {"probes": router.probes, "ratio": router.ratio, "recall": index.recall}
    summary = {
        "settings": asdict(index.settings),
        **scalars,
        **{name: arr.tolist() for name, arr in arrays.items()},
    }
    _save_artifact(spark, path, "index", summary, postings=index.postings)


def load_index(spark: SparkSession, path: str) -> VectorIndex:
    summary = _load_summary(spark, path, "index")
    settings = IndexSettings(**summary["settings"])
    centroids, primary_counts, list_sizes = (
        np.array(summary[name]) for name in ("centroids", "residents", "list_sizes")
    )
    graph = CentroidGraph.build(centroids, settings.graph_degree)
    router = Router(
        graph, settings.beam_width, summary["probes"], summary["ratio"], primary_counts
    )
    return VectorIndex(
        spark.read.parquet(f"{path}/postings"),
        list_sizes,
        router,
        summary["recall"],
        settings,
    )


def _save_artifact(
    spark: SparkSession,
    path: str,
    kind: str,
    summary: dict[str, Any],
    **tables: DataFrame,
) -> None:
    if SharedPath(spark, path).exists():
        raise FileExistsError(f"{path} exists already")
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}")
    SharedPath(spark, f"{path}/{kind}.json").write_json(summary, indent=None)


def _load_summary(spark: SparkSession, path: str, kind: str) -> dict[str, Any]:
    return SharedPath(spark, f"{path}/{kind}.json").require(f"saved {kind}").read_json()
