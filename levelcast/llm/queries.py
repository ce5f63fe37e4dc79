"""Queries that run the corpus operators on the tables in a data directory. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levelcast.llm.decontamination import to_question_answer_pairs, flag_contaminated
from levelcast.llm.katz import fit_katz, score_katz
from levelcast.llm.language import identify_language, learn_profiles
from levelcast.llm.line_templates import drop_recurring_lines
from levelcast.llm.neighbours import nearest_neighbours
from levelcast.llm.packing import split_into_pieces, assign_sequences
from levelcast.llm.quality import fit_quality, score_quality
from levelcast.llm.simhash import near_duplicate_groups
from levelcast.llm.tables import read_documents, read_table
from levelcast.llm.vocabulary import add_one_scores

# Minimum score for a document to be classified as high quality.
QUALITY_THRESHOLD = 0.3


def held_out(num_folds: int, fold: int) -> Column:
    """Return a predicate that is true when ``doc_id`` hashes to the fold held out from training."""
    return F.expr(f"crc32(string(doc_id)) % {num_folds} = {fold}")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under Katz trigram and add-one unigram models fit on 6 of 7 folds."""
    documents = read_documents(spark, data_dir)
    is_held_out = held_out(7, 2)
    model = fit_katz(documents.filter(~is_held_out))
    scores = score_katz(documents, model).join(
        add_one_scores(documents, model.vocabulary), "doc_id"
    )
    train_tokens = F.lit(model.vocabulary.tokens).cast("bigint").alias("train_tokens")
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose templates recur across documents, and count the lines removed from each document."""
    return drop_recurring_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces = split_into_pieces(read_documents(spark, data_dir))
    return assign_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours, among all embeddings, of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 100 = 0"), k=10)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on 3 of 4 folds."""
    documents = read_documents(spark, data_dir)
    is_held_out = held_out(4, 2)
    predictions = identify_language(
        documents.select("doc_id", "text"),
        learn_profiles(documents.filter(~is_held_out)),
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "margin"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, using a classifier trained on 4 of 5 label folds."""
    documents = read_documents(spark, data_dir)
    is_held_out = held_out(5, 0)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    scored = score_quality(
        documents.select("doc_id", "text"), fit_quality(documents, labels)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, with the evidence for each document's longest match."""
    benchmark_items = to_question_answer_pairs(read_table(spark, data_dir, "benchmark"))
    return flag_contaminated(
        read_documents(spark, data_dir).select("doc_id", "text"), benchmark_items
    ).drop("text")
