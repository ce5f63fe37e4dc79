"""SQL literals and small general-purpose expressions."""

from collections.abc import Sequence

UP_TO_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
WHOLE_PARTITION = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def quoted(name: str) -> str:
    """Quote and escape a column name from an external source, such as model metadata."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """Build an exact double literal. Spark would parse a bare ``0.7`` as a decimal."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def text(value: str) -> str:
    """Build an escaped string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null. Spark treats NaN as greater than any threshold."""
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def evaluate_once(expr: str) -> str:
    """Wrap an expensive expression in a single-row generator so Spark does not inline it into downstream filters."""
    return f"explode(array({expr}))"


def floor_div(value: str, divisor: int) -> str:
    """Perform integer division, rounding towards negative infinity."""
    return f"((({value}) - pmod({value}, {divisor}L)) DIV {divisor}L)"


def over(partition_keys: Sequence[str], order_by: str, frame: str = "") -> str:
    """Build the ``OVER`` clause of a window function."""
    partition_clause = (
        f"PARTITION BY {', '.join(partition_keys)} " if partition_keys else ""
    )
    return f"OVER ({partition_clause}ORDER BY {order_by} {frame})"
