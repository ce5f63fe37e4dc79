"""Boilerplate line removal using templates mined with a fixed-depth parse tree (He et al., 2017).

Tokens containing digits are masked, and each line is routed to a leaf by its token count and leading
tokens. Within a leaf, each (position, token) pair is a field, whose support is the number of distinct
lines containing it. A line's highest-support fields become the constants of its template, and the
rest become variables. Unlike a streaming parser, this produces the same templates regardless of row
order. Only built-in DataFrame functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levelcast.functions.sql import evaluate_once
from levelcast.llm.tables import Scratch, store, unpack_row, pack_row
from levelcast.operators.skew import salted_join

# Surrogate key that distinguishes rows even when doc_id is null or duplicated.
_ROW_KEY = "xxhash64(doc_id, text) AS row_key"

# Identifies a line occurrence. Used as the join salt to spread very frequent lines across tasks.
_LINE_KEY = ("row_key", "line_no")


@dataclass(frozen=True)
class TemplateSettings:
    leading_tokens: int = 2
    # Minimum fraction of a line's non-leading tokens that must be constant in its template.
    similarity: float = 0.6
    # Minimum document frequency for a template to count as recurring.
    min_documents: int = 3
    # Lines with more tokens than this are unlikely to match by chance, so two documents make them recurring.
    chance_tokens: int = 50
    # Whether to keep a text made up mostly of recurring lines in the first document that contains them.
    keep_originals: bool = True


def drop_recurring_lines(
    documents: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Remove lines matching recurring templates from ``text`` and add their count as ``dropped_lines``.

    A document that would lose over half of its text is treated as a duplicate rather than a page with
    boilerplate. With ``keep_originals``, it keeps lines whose template appears in no smaller ``doc_id``,
    so heavily duplicated text is not removed everywhere. If over half of a text is shared with other
    documents, including a long line, its shared short lines also count as recurring. This avoids
    reducing a duplicate pair to two fragments.

    Blank lines are kept, null and empty texts are unchanged, and a text that loses all lines becomes
    empty. Rows with the same ``doc_id`` and text count as one document; a null ``doc_id`` is never the
    original. An existing ``dropped_lines`` column is overwritten; all others are preserved.
    """
    with Scratch() as scratch:
        lines_df = scratch.store(_assign_line_templates(documents, settings, scratch))
        doc_freq_df = lines_df.groupBy("template").agg(
            F.expr("count(DISTINCT row_key) AS n"), F.expr("min(doc_id) AS first")
        )
        shared_templates_df = scratch.store(
            doc_freq_df.filter(f"n >= {min(settings.min_documents, 2)}")
        )
        drop_candidates_df = store(
            salted_join(lines_df, shared_templates_df, ["template"], _LINE_KEY)
            .groupBy("row_key")
            .agg(
                F.expr("collect_set(line_no) AS shared"),
                F.expr(
                    f"collect_set(if(is_long OR n >= {settings.min_documents}, line_no, NULL)) AS recurring"
                ),
                F.expr("collect_set(if(doc_id = first, line_no, NULL)) AS original"),
                F.expr("bool_or(is_long) AS shares_long"),
            )
            .filter("size(recurring) > 0")
        )
    recurring_expr = (
        f"if(shares_long AND {_exceeds_half_of_text('shared')}, shared, recurring)"
    )
    drop_expr = f"if({settings.keep_originals} AND {_exceeds_half_of_text('recurring')}, array_except(recurring, original), recurring)"
    flagged_df = (
        documents.select(pack_row(documents), F.expr(_ROW_KEY))
        .join(drop_candidates_df.hint("shuffle_hash"), "row_key", "left")
        .selectExpr("*", r"if(recurring IS NULL, NULL, split(row.text, '\n')) AS lines")
        .selectExpr("row", "lines", "original", f"{recurring_expr} AS recurring")
        .selectExpr("row", "lines", f"{drop_expr} AS cut")
    )
    retained_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), cut), line_no -> lines[line_no])"
    return unpack_row(
        flagged_df,
        text=F.expr(
            rf"if(cut IS NULL, row.text, array_join({retained_lines_expr}, '\n'))"
        ),
        dropped_lines=F.expr("coalesce(array_size(cut), 0)"),
    )


def _exceeds_half_of_text(line_numbers_col: str) -> str:
    return f"2 * aggregate({line_numbers_col}, 0L, (size, line_no) -> size + length(lines[line_no])) > length(row.text)"


def _assign_line_templates(
    documents: DataFrame, settings: TemplateSettings, scratch: Scratch
) -> DataFrame:
    """Return ``row_key``, ``doc_id``, ``line_no``, ``is_long`` and the ``template`` ID for each non-blank line."""
    parsed_df = _parse_lines(documents, settings)
    lines_df = scratch.store(parsed_df.drop("masked"))
    occurrence_id = F.xxhash64(*_LINE_KEY)
    distinct_lines_df = scratch.store(
        lines_df.groupBy("leaf", "line").agg(F.min(occurrence_id).alias("place"))
    )
    # Templates can only be inferred for leaves with more than one distinct line.
    leaves_df = scratch.store(
        distinct_lines_df.groupBy("leaf").count().filter("count > 1").select("leaf")
    )
    # Fetch each distinct line's text from a single occurrence to avoid skew from very frequent lines.
    occurrences_df = (
        distinct_lines_df.join(leaves_df, "leaf", "left_semi")
        .select("place")
        .hint("shuffle_hash")
    )
    variants_df = (
        parsed_df.withColumn("place", occurrence_id)
        .join(occurrences_df, "place", "left_semi")
        .select("leaf", "line", "masked")
    )
    templates_df = scratch.store(
        _infer_templates(scratch.store(variants_df.distinct()), settings, scratch)
    )
    return salted_join(lines_df, templates_df, ["line"], _LINE_KEY, "left").selectExpr(
        "row_key",
        "doc_id",
        "line_no",
        "is_long",
        "coalesce(template, line) AS template",
    )


def _parse_lines(documents: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return each non-blank line's ``masked`` text, the hash of that text as ``line``, and its parse tree ``leaf``."""
    normalised_expr = r"trim(if(contains(raw, '  ') OR raw RLIKE r'[\t-\r]', regexp_replace(raw, r'\s+', ' '), raw))"
    mask_numbers_expr = (
        r"regexp_replace(spaced, r'(?<![^ ])[^ 0-9]*+[0-9][^ ]*+', '<*>')"
    )
    # Numeric-only lines are data. If masked, they would match every other such line with the same token count.
    has_word_expr = r"spaced RLIKE r'(?<![^ ])[^ 0-9\p{L}]*+\p{L}[^ 0-9]*+(?![^ ])'"
    masked_expr = (
        f"if(spaced RLIKE '[0-9]' AND {has_word_expr}, {mask_numbers_expr}, spaced)"
    )
    space_count_expr = "octet_length(masked) - octet_length(replace(masked, ' '))"
    return (
        documents.selectExpr(_ROW_KEY, "doc_id", "text")
        .selectExpr(
            "row_key", "doc_id", r"posexplode(split(text, '\n')) AS (line_no, raw)"
        )
        .selectExpr(
            "row_key",
            "doc_id",
            "line_no",
            f"{evaluate_once(normalised_expr)} AS spaced",
        )
        .filter("spaced != ''")
        .selectExpr(
            "row_key", "doc_id", "line_no", f"{evaluate_once(masked_expr)} AS masked"
        )
        .selectExpr("*", f"{space_count_expr} AS gaps")
        .selectExpr(
            "* EXCEPT (gaps)",
            "xxhash64(masked) AS line",
            f"xxhash64(gaps, substring_index(masked, ' ', {settings.leading_tokens})) AS leaf",
            f"gaps >= {settings.chance_tokens} AS is_long",
        )
    )


def _infer_templates(
    variants: DataFrame, settings: TemplateSettings, scratch: Scratch
) -> DataFrame:
    """Return the ``template`` ID for each distinct ``line`` that shares enough fields with others in its leaf."""
    # All lines in a leaf share their leading tokens, so those do not count towards similarity.
    num_leading_expr = f"least(size(tokens), {settings.leading_tokens})"
    min_constants_expr = f"greatest({num_leading_expr} + int(ceil({settings.similarity} * (size(tokens) - {num_leading_expr}))), 1)"
    fields_df = (
        variants.selectExpr("leaf", "line", "split(masked, ' ') AS tokens")
        .selectExpr("*", f"{min_constants_expr} AS constants")
        .selectExpr(
            "leaf", "line", "constants", "posexplode(tokens) AS (position, token)"
        )
        .selectExpr("line", "constants", "xxhash64(leaf, position, token) AS field")
    )
    shared_fields_df = scratch.store(
        fields_df.groupBy("field")
        .agg(F.expr("count(*) AS support"))
        .filter("support > 1")
    )
    fields_by_support = F.expr(
        "sort_array(collect_list(struct(support, field)), false) AS fields"
    )
    constant_fields_expr = (
        "filter(fields, own -> own.support >= fields[constants - 1].support).field"
    )
    return (
        fields_df.join(shared_fields_df.hint("shuffle_hash"), "field")
        .groupBy("line", "constants")
        .agg(fields_by_support)
        .filter("size(fields) >= constants")
        .selectExpr("line", f"xxhash64(sort_array({constant_fields_expr})) AS template")
    )
