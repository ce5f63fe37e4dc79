"""Tests for the corpus CLI commands, chained through their output files. All texts are synthetic."""

import pytest

from levelcast.llm.cli import COMMANDS, main
from levelcast.sources.scratch import create_local_df
from tests.llm.corpora import collect_by_id, generate_text


@pytest.fixture
def run(spark, tmp_path):
    """Write a sample corpus and return a command runner that resolves path options relative to ``tmp_path``."""
    rows = [
        (1, generate_text(1, 80), "ka"),
        (2, generate_text(1, 80).upper(), "ka"),
        (3, "Совсем другой язык", "ru"),
    ]
    create_local_df(
        spark, rows, "doc_id bigint, text string, lang string"
    ).write.parquet(f"{tmp_path}/raw")
    return lambda *args, **paths: main(
        [*args, *(f"--{option}={tmp_path}/{name}" for option, name in paths.items())],
        spark,
    )


def test_identify_languages_loads_model_saved_by_learn_languages(spark, run, tmp_path):
    run("learn-languages", documents="raw", model="profiles")
    run("identify-languages", documents="raw", model="profiles", output="identified")
    assert collect_by_id(spark.read.parquet(f"{tmp_path}/identified"), "lang_pred") == {
        1: "ka",
        2: "ka",
        3: "ru",
    }


def test_packs_deduplicated_documents(spark, run, tmp_path):
    run("drop-near-duplicates", documents="raw", output="unique")
    run("pack", "--capacity=64", documents="unique", output="sequences")
    sequences = spark.read.parquet(f"{tmp_path}/sequences").collect()
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == {1, 3}
    assert max(len(row.ids) for row in sequences) == 4 * 64


def test_every_command_requires_path_options(capsys):
    for command in COMMANDS:
        with pytest.raises(SystemExit):
            main([command.__name__.replace("_", "-")])
        assert "the following arguments are required: --" in capsys.readouterr().err
