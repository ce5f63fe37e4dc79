"""Hot key detection and skew-aware joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row count above which a key is considered hot and worth splitting across tasks.
HOT_ROWS = 200_000

# Any key outside the top 1,000 accounts for less than 0.1% of all rows.
MAX_HOT_KEYS = 1000

# Maximum row count for broadcasting a narrow lookup table.
BROADCAST_ROWS = 1_000_000


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_rows: int = HOT_ROWS
) -> DataFrame | None:
    """Return the top keys exceeding ``hot_rows``, with ``group_rows`` and a ``hot_key`` index, or None if none do."""
    hot_key_counts = (
        df.groupBy(*keys)
        .agg(F.expr("count(*) AS group_rows"))
        .filter(f"group_rows > {hot_rows}")
    )
    top_keys = (
        hot_key_counts.orderBy(F.desc("group_rows")).limit(MAX_HOT_KEYS).toArrow()
    )
    if not top_keys.num_rows:
        return None
    return df.sparkSession.createDataFrame(
        top_keys.append_column("hot_key", [range(top_keys.num_rows)])
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys to spread their rows across tasks.

    A hot key's ``facts`` are hashed on ``salt_cols`` into buckets of about ``hot_rows`` rows, and
    its ``lookup`` rows are replicated to each bucket. Only the bounded result of ``find_hot_keys`` is
    broadcast. The join keys of ``facts`` are scanned twice, so they should be cheap to compute.
    """
    join_keys = list(join_keys)
    hot_keys = find_hot_keys(facts, join_keys, hot_rows)
    if hot_keys is None:
        return facts.join(lookup, join_keys, how)
    salt_counts = F.broadcast(
        hot_keys.selectExpr(*join_keys, f"ceil(group_rows / {hot_rows}) AS salts")
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            df.join(salt_counts, join_keys, "left")
            .withColumn("salt", F.expr(salt_expr))
            .drop("salts")
        )

    salted_facts = add_salt(
        facts, f"pmod(xxhash64({', '.join(salt_cols)}), nvl(salts, 1))"
    )
    salted_lookup = add_salt(lookup, "explode(sequence(0, nvl(salts, 1) - 1))")
    return salted_facts.join(
        salted_lookup.hint("shuffle_hash"), [*join_keys, "salt"], how
    ).drop("salt")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    lookup_rows: int | None = None,
    broadcast_rows: int = BROADCAST_ROWS,
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """Inner join skewed ``facts`` to a ``lookup`` table that has one row per key.

    A small lookup is broadcast; pass ``lookup_rows``, an upper bound on its size, to skip counting it.
    For a large lookup, only the hot key rows are broadcast and the remaining facts use a shuffle join.
    """
    join_keys = list(join_keys)
    if (lookup.count() if lookup_rows is None else lookup_rows) <= broadcast_rows:
        return facts.join(F.broadcast(lookup), join_keys)
    hot_keys = find_hot_keys(facts, join_keys, hot_rows)
    if hot_keys is None:
        return facts.join(lookup, join_keys)
    hot_lookup = lookup.join(F.broadcast(hot_keys), join_keys, "left_semi")
    cold_facts = facts.join(F.broadcast(hot_keys), join_keys, "left_anti")
    return facts.join(F.broadcast(hot_lookup), join_keys).unionByName(
        cold_facts.join(lookup, join_keys)
    )
