"""Lenient parsers for station files. Malformed input becomes null instead of raising an error."""

import re
from collections.abc import Sequence
from itertools import product

from levelcast.functions.sql import finite_or_null, text

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Possessive quantifiers keep matching linear and avoid stack overflows on arbitrarily long cells.
_QUOTED = r'"((?:[^"]++|"")*+)"?'
_CELL = rf",((?:{_QUOTED})?[^,]*+)"
# Fast path: most lines need no cleaning (visible ASCII, no quotes, at most one space between date and time).
_PLAIN_LINE = r"^[!#-~]*+(?:(?<=\d) \d[!#-~]*+)?\z"
_DECIMAL = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_LOCAL_TIME = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d++)?"
_UNZONED_TIME = _LOCAL_TIME + r"\z"
_ZONED_TIME = _LOCAL_TIME + r"(?:Z|[+-]\d\d:\d\d)\z"


def split_cells(line: str) -> str:
    """Split a CSV line with any number of columns into cells, then unquote and trim each one."""
    raw_cells = f"regexp_extract_all(concat(',', {line}), {text(_CELL)}, 1)"
    inner = f"regexp_replace(cell, {text('^' + _QUOTED)}, '$1')"
    unquoted = f"""if(startswith(cell, '"'), replace({inner}, '""', '"'), cell)"""
    cleaned = f"transform({raw_cells}, cell -> {strip(unquoted)})"
    return f"if({line} RLIKE {text(_PLAIN_LINE)}, split({line}, ',', -1), {cleaned})"


def strip(value: str) -> str:
    return f"btrim({value}, {text(WHITE_SPACE)})"


def parse_number(cell: str) -> str:
    """Parse a finite decimal number. A plain cast would also accept ``NaN``, ``1f`` and ``0x1p3``."""
    return f"if({cell} RLIKE {text(_DECIMAL)}, {finite_or_null(f'try_cast({cell} AS double)')}, NULL)"


def parse_time(cell: str, formats: Sequence[str] = ()) -> str:
    """Parse an ISO timestamp, falling back to ``formats``. Values without a zone or offset are treated as UTC."""
    zoned_iso = (
        f"CASE WHEN {cell} RLIKE {text(_ZONED_TIME)} THEN {cell} "
        f"WHEN {cell} RLIKE {text(_UNZONED_TIME)} THEN concat({cell}, 'Z') END"
    )
    fallbacks = [
        (
            f"try_to_timestamp({cell}, {text(pattern)})"
            if _has_timezone_field(pattern)
            else f"try_to_timestamp(concat({cell}, ' Z'), {text(pattern + ' X')})"
        )
        for pattern in formats
    ]
    return f"coalesce({', '.join([f'try_cast({zoned_iso} AS timestamp)', *fallbacks])})"


def parse_flag(cell: str) -> str:
    """Return 1 for ``1`` or ``TRUE`` (case-insensitive), and 0 otherwise."""
    return f"if({cell} IN ('1', {_case_variants('true')}), 1, 0)"


def is_flag(cell: str) -> str:
    """Check whether the cell holds an explicit true or false flag value, rather than one that defaults to 0."""
    return f"{cell} IN ('1', '0', {_case_variants('true')}, {_case_variants('false')})"


def _has_timezone_field(pattern: str) -> bool:
    """Check whether a datetime pattern has a zone or offset field outside its quoted literals."""
    return bool(re.search("[OVXZxz]", re.sub("'[^']*'", "", pattern)))


def _case_variants(word: str) -> str:
    """List every case variant of ``word`` as SQL literals. An ``IN`` lookup is cheaper than case conversion."""
    return ", ".join(
        text("".join(letters))
        for letters in product(*zip(word, word.upper(), strict=True))
    )
