"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the
full output of the previous stage. Every stage except the last returns the same columns as ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelcast.llm.decontamination import to_question_answer_pairs, drop_contaminated
from levelcast.llm.language import UNDETERMINED, identify_language, learn_profiles
from levelcast.llm.line_templates import drop_recurring_lines
from levelcast.llm.packing import pack_documents
from levelcast.llm.simhash import drop_near_duplicates
from levelcast.llm.tables import (
    Scratch,
    read_documents,
    read_table,
    unpack_row,
    pack_row,
)

# A document scoring below this has almost no overlap with any language profile in the corpus.
MIN_LANGUAGE_SCORE = 0.1


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no language in the ``lang`` column, including null text and text without letters."""
    identified_df = identify_language(
        docs.select(pack_row(docs), "text"), learn_profiles(docs)
    )
    return unpack_row(
        identified_df.filter(
            (F.col("lang_pred") != UNDETERMINED)
            & (F.col("score") >= MIN_LANGUAGE_SCORE)
        )
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match recurring templates, recompute ``n_chars``, and drop documents left blank."""
    packed_row = pack_row(docs).withField("text", F.lit("")).alias("row")
    cleaned_df = drop_recurring_lines(docs.select(packed_row, "doc_id", "text"))
    length_cols = (
        {"n_chars": F.length("text").cast("bigint")}
        if "n_chars" in docs.columns
        else {}
    )
    return unpack_row(
        cleaned_df.filter(F.col("text").rlike(r"\S")), text=F.col("text"), **length_cols
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(
        docs, to_question_answer_pairs(read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results in shared scratch storage."""
    docs = read_documents(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with Scratch() as scratch:
        for _, stage in filter_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
            scratch.keep_only(docs)
        return final_stage(spark, docs, sf_dir)
