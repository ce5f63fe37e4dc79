"""Save/load round-trip tests for fitted models. All texts and URLs are synthetic."""

import numpy as np
import pytest

from levelcast.llm import model_files
from levelcast.llm.language import ProfileSettings, learn_profiles
from levelcast.llm.neighbours import build_index, search
from levelcast.llm.quality import QualityModel, QualitySettings
from levelcast.llm.urls import ALLOW, BLOCK, build_blocklist, classify_urls
from levelcast.sources.scratch import create_local_df
from tests.llm.corpora import collect_by_id


def test_profiles_round_trip_with_settings(spark, tmp_path):
    labelled_df = create_local_df(
        spark, [("de", "Größe über alles"), ("zh", "水位")], "lang string, text string"
    )
    profiles = learn_profiles(labelled_df, ProfileSettings(longest_ngram=3))
    model_files.save_profiles(spark, profiles, f"{tmp_path}/model")
    assert model_files.load_profiles(spark, f"{tmp_path}/model") == profiles


@pytest.mark.parametrize("weights", [[0.1 + 0.2, 0, 0, -1e-300], [0, 0, 0, 0]])
def test_quality_weights_round_trip_exactly(spark, tmp_path, weights):
    model = QualityModel(np.array(weights, float), QualitySettings(slots=4))
    model_files.save_quality(spark, model, f"{tmp_path}/model")
    loaded = model_files.load_quality(spark, f"{tmp_path}/model")
    assert (loaded.weights.tolist(), loaded.settings) == (weights, model.settings)

    with pytest.raises(FileExistsError):
        model_files.save_quality(spark, model, f"{tmp_path}/model")
    with pytest.raises(FileNotFoundError, match="saved profiles"):
        model_files.load_profiles(spark, f"{tmp_path}/model")


def test_loaded_blocklist_blocks_listed_urls(spark, tmp_path):
    urls_df = spark.range(200).selectExpr(
        "id", "concat('https://a.example/', id) AS url"
    )
    model_files.save_blocklist(
        spark, build_blocklist(urls_df.filter("id < 100")), f"{tmp_path}/list"
    )
    classified_df = classify_urls(
        urls_df, model_files.load_blocklist(spark, f"{tmp_path}/list")
    )
    assert collect_by_id(classified_df, "verdict", "id") == {
        url_id: BLOCK if url_id < 100 else ALLOW for url_id in range(200)
    }


def test_loaded_index_returns_same_neighbours(spark, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(400, 6)).tolist()
    embeddings_df = create_local_df(
        spark, enumerate(vectors), "vec_id bigint, embedding array<double>"
    )
    index = build_index(embeddings_df)
    queries_df = embeddings_df.filter("vec_id < 20")
    model_files.save_index(spark, index, f"{tmp_path}/index")
    actual = search(
        model_files.load_index(spark, f"{tmp_path}/index"), queries_df
    ).collect()
    assert len(actual) == 200 and sorted(actual) == sorted(
        search(index, queries_df).collect()
    )
