"""Classify URLs using a small set of host and path rules and an arbitrarily large blocklist.

A size-capped blocked Bloom filter (Putze et al., 2007) built from the blocklist rules out most
pages map-side. Only possible hits are shuffled for an exact hash join against the blocklist, which
removes the false positives. Only built-in DataFrame functions are used.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levelcast.llm.tables import store, unpack_row, pack_row
from levelcast.operators.skew import salted_join

ALLOW, BLOCK = "allow", "block"

# Query parameters that only identify the traffic source.
TRACKING_PARAMETER = "(?i)^(utm_[a-z]+|fbclid|gclid|msclkid|ref)(=|$)"

# A block is one cache line, and a URL sets one bit in each of its 64-bit words.
_WORDS_PER_BLOCK = 8


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and all its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Blocklist:
    """The distinct ``canonical`` URLs and the non-empty blocks of their Bloom filter."""

    urls: DataFrame
    blocks: DataFrame
    block_count: int

    def probe(self, df: DataFrame) -> DataFrame:
        """Add ``possible_hit``, which is true for every blocklisted ``canonical`` and a few false positives."""
        joined = df.withColumn("block", _bloom_block_index(self.block_count)).join(
            F.broadcast(self.blocks), "block", "left"
        )
        all_set = " AND ".join(
            f"words[{word}] & {_bloom_bit(word)} != 0"
            for word in range(_WORDS_PER_BLOCK)
        )
        return joined.select(
            *df.columns,
            F.expr(f"nvl(canonical IS NOT NULL AND {all_set}, false) AS possible_hit"),
        )


def build_blocklist(
    urls_df: DataFrame, bits_per_url: int = 16, max_filter_bytes: int = 64 << 20
) -> Blocklist:
    """Build a blocklist from the ``url`` column, dropping nulls, duplicates and values without a host.

    The Bloom filter is broadcast, so it is capped at ``max_filter_bytes``. A larger list gets fewer
    bits per URL, which sends more pages to the exact join but does not affect the verdicts.
    """
    urls = store(
        urls_df.select(_evaluate_once(canonical_url(F.col("url"))).alias("canonical"))
        .dropna()
        .distinct()
    )
    block_count = max(
        min(urls.count() * bits_per_url // 8, max_filter_bytes)
        // (8 * _WORDS_PER_BLOCK),
        1,
    )
    word_exprs = ", ".join(
        f"bit_or({_bloom_bit(word)})" for word in range(_WORDS_PER_BLOCK)
    )
    blocks = urls.groupBy(_bloom_block_index(block_count).alias("block")).agg(
        F.expr(f"array({word_exprs}) AS words")
    )
    return Blocklist(urls, store(blocks), block_count)


def classify_urls(
    pages: DataFrame, blocklist: Blocklist, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed`` based on each row's ``url``.

    The longest matching rule applies, with ties broken by rule order. If no rule matches, a page is
    blocked if it is on the blocklist. A null URL or one without ``://`` has an empty host and path,
    and is allowed. Duplicate rows are preserved, as are input columns not overwritten by these six.
    """
    parsed = pages.select(
        pack_row(pages), _evaluate_once(canonical_url(F.col("url"))).alias("canonical")
    )
    probed = blocklist.probe(parsed)
    lookup = blocklist.urls.withColumn("listed", F.lit(True)).hint("shuffle_hash")
    # Rows for a hot URL may all be identical, so salt by input partition ID.
    candidates = salted_join(
        probed.filter("possible_hit"),
        lookup,
        ["canonical"],
        ["spark_partition_id()"],
        "left",
    )
    annotated = (
        candidates.unionByName(
            probed.filter("NOT possible_hit"), allowMissingColumns=True
        )
        .withColumns(
            {"host": url_host(F.col("row.url")), "path": url_path(F.col("row.url"))}
        )
        .withColumn("rule", _longest_matching_rule(rules))
    )
    is_listed = F.col("listed").isNotNull()
    return unpack_row(
        annotated,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("rule.name"),
        verdict=F.coalesce("rule.verdict", F.when(is_listed, BLOCK).otherwise(ALLOW)),
        canonical_url=F.col("canonical"),
        listed=is_listed,
    )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: the text after the first ``://`` up to ``/``, ``?`` or ``#``."""
    return F.translate(
        _extract_url_part(url, "://([^/?#]*)"),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def url_path(url: Column) -> Column:
    """Extract the path: the text after the host up to ``?`` or ``#``."""
    return _extract_url_part(url, "://[^/?#]*([^?#]*)")


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, fragment, tracking parameters and empty
    path segments, resolves dot segments, and sorts the remaining query parameters.
    """
    url = F.trim(url)
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443|:)?$", "")
    segments = F.aggregate(
        F.filter(F.split(url_path(url), "/"), lambda segment: ~segment.isin("", ".")),
        F.array().cast("array<string>"),
        lambda acc, segment: F.when(
            segment != "..", F.array_append(acc, segment)
        ).otherwise(F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))),
    )
    params = F.split(_extract_url_part(url, r"://[^?#]*\??([^#]*)"), "&")
    non_tracking_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER)
    )
    query = F.array_join(F.sort_array(non_tracking_params), "&")
    canonical = F.concat(
        F.nullif(host, F.lit("")),
        F.lit("/"),
        F.array_join(segments, "/"),
        F.lit("?"),
        query,
    )
    return F.regexp_replace(canonical, r"\?\z", "")


def _extract_url_part(url: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))


def _evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a one-row generator so Spark does not inline it into downstream filters and join keys."""
    return F.explode(F.array(value))


def _bloom_block_index(block_count: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), "canonical"), F.lit(block_count))


def _bloom_bit(word_index: int) -> str:
    """Return SQL for the URL's single-bit mask in one word of its block, selected by six bits of its hash."""
    return f"shiftleft(1L, int(shiftrightunsigned(xxhash64(canonical), {6 * word_index}) & 63))"


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    match_exprs = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(str(rule)).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
    )
