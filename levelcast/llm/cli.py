"""Run a corpus operator on Parquet tables and write the result to a new folder."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from levelcast.llm import (
    decontamination,
    katz,
    language,
    model_files,
    neighbours,
    packing,
    quality,
    simhash,
    urls,
)
from levelcast.llm.katz_store import load_katz, save_katz
from levelcast.llm.line_templates import drop_recurring_lines
from levelcast.llm.quotations import build_conversations
from levelcast.session import build_session

# Help text by parameter name. Each command parameter after ``spark`` becomes a CLI option.
_OPTIONS = {
    "documents": "table with doc_id and text",
    "labels": "table with doc_id and quality, which is 0 or 1",
    "benchmark": "table with item_id, and either question and answer or text",
    "pages": "table with url",
    "vectors": "table with vec_id and embedding",
    "messages": "table with message_id, forum, sent, role and text",
    "model": "folder of the model, blocklist or index",
    "output": "new folder for the result, as Parquet",
    "tokenizer": "tokenizer file; default: byte_bpe_50k.json in $TOKENIZER_DIR",
    "capacity": "tokens in a sequence; default: %(default)s",
    "nearest": "neighbours of each vector; default: %(default)s",
}


def learn_languages(spark: SparkSession, documents: str, model: str) -> None:
    """Learn a language profile for each distinct value in the lang column."""
    model_files.save_profiles(
        spark, language.learn_profiles(spark.read.parquet(documents)), model
    )


def identify_languages(
    spark: SparkSession, documents: str, model: str, output: str
) -> None:
    """Label each document with its predicted language using saved profiles."""
    profiles = model_files.load_profiles(spark, model)
    language.identify_language(spark.read.parquet(documents), profiles).write.parquet(
        output
    )


def fit_quality(spark: SparkSession, documents: str, labels: str, model: str) -> None:
    """Fit the quality classifier."""
    labels_df = spark.read.parquet(labels).selectExpr("doc_id", "quality AS label")
    model_files.save_quality(
        spark, quality.fit_quality(spark.read.parquet(documents), labels_df), model
    )


def score_quality(spark: SparkSession, documents: str, model: str, output: str) -> None:
    """Add the predicted probability that each document is high quality."""
    quality.score_quality(
        spark.read.parquet(documents), model_files.load_quality(spark, model)
    ).write.parquet(output)


def fit_language_model(spark: SparkSession, documents: str, model: str) -> None:
    """Fit a trigram language model with Katz backoff."""
    save_katz(katz.fit_katz(spark.read.parquet(documents)), model)


def score_perplexity(
    spark: SparkSession, documents: str, model: str, output: str
) -> None:
    """Compute each document's log10 probability and perplexity under a language model."""
    katz.score_katz(
        spark.read.parquet(documents), load_katz(spark, model)
    ).write.parquet(output)


def build_blocklist(spark: SparkSession, pages: str, model: str) -> None:
    """Build a blocklist index from a table of URLs."""
    model_files.save_blocklist(
        spark, urls.build_blocklist(spark.read.parquet(pages)), model
    )


def judge_urls(spark: SparkSession, pages: str, model: str, output: str) -> None:
    """Flag pages whose URL matches a blocklist."""
    urls.classify_urls(
        spark.read.parquet(pages), model_files.load_blocklist(spark, model)
    ).write.parquet(output)


def build_index(spark: SparkSession, vectors: str, model: str) -> None:
    """Build a vector index for nearest-neighbour search."""
    if not (index := neighbours.build_index(spark.read.parquet(vectors))):
        raise ValueError(f"{vectors} holds no usable vector")
    model_files.save_index(spark, index, model)


def search_index(
    spark: SparkSession, vectors: str, model: str, output: str, nearest: int = 10
) -> None:
    """Find the nearest indexed neighbours of each vector."""
    neighbours.search(
        model_files.load_index(spark, model), spark.read.parquet(vectors), nearest
    ).write.parquet(output)


def drop_boilerplate(spark: SparkSession, documents: str, output: str) -> None:
    """Remove boilerplate lines whose templates recur across documents."""
    drop_recurring_lines(spark.read.parquet(documents)).write.parquet(output)


def drop_near_duplicates(spark: SparkSession, documents: str, output: str) -> None:
    """Keep one document from each group of near-duplicates."""
    simhash.drop_near_duplicates(spark.read.parquet(documents)).write.parquet(output)


def decontaminate(
    spark: SparkSession, documents: str, benchmark: str, output: str
) -> None:
    """Drop documents that contain a benchmark item."""
    items_df = spark.read.parquet(benchmark)
    items_df = (
        items_df
        if "question" in items_df.columns
        else decontamination.to_question_answer_pairs(items_df)
    )
    decontamination.drop_contaminated(
        spark.read.parquet(documents), items_df
    ).write.parquet(output)


def pack(
    spark: SparkSession,
    documents: str,
    output: str,
    capacity: int = 2048,
    tokenizer: str = "",
) -> None:
    """Tokenize documents and pack them into training sequences."""
    settings = packing.PackingSettings(capacity, tokenizer_path=tokenizer)
    packing.assemble_sequences(
        packing.pack_documents(spark.read.parquet(documents), settings)
    ).write.parquet(output)


def link_quotes(spark: SparkSession, messages: str, output: str) -> None:
    """Reconstruct conversations from messages that quote one another."""
    build_conversations(spark.read.parquet(messages)).write.parquet(output)


COMMANDS = (
    learn_languages,
    identify_languages,
    fit_quality,
    score_quality,
    fit_language_model,
    score_perplexity,
    build_blocklist,
    judge_urls,
    build_index,
    search_index,
    drop_boilerplate,
    drop_near_duplicates,
    decontaminate,
    pack,
    link_quotes,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    master = options.pop("master")
    command(spark or build_session(f"levelcast-{command.__name__}", master), **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("python -m levelcast.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; default: as spark-submit decides"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        sub = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            arg_kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            sub.add_argument(
                f"--{name}",
                type=parameter.annotation,
                help=_OPTIONS[name],
                **arg_kwargs,
            )
    return parser
