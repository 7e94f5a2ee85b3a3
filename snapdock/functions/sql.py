"""SQL string builders. Deeply nested expressions are written as SQL so Spark can build them in a single call."""

from __future__ import annotations

import string
from collections.abc import Iterable, Sequence

# Whitespace characters trimmed from option values and type names. The highest code point is U+3000.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def quoted(name: str) -> str:
    """Quote ``name`` as an identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literals(values: Iterable[str]) -> str:
    return ", ".join(map(literal, values))


def long_array(values: Iterable[int]) -> str:
    return f"cast(array({', '.join(f'{int(value)}L' for value in values)}) AS array<bigint>)"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``. The value is evaluated once, however often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"


def trim_whitespace(text: str) -> str:
    return f"btrim({text}, {literal(WHITESPACE)})"


def ascii_lower(text: str) -> str:
    """Build SQL to lowercase ASCII letters, leaving other characters unchanged."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def row_hash(columns: Sequence[str]) -> str:
    """Build SQL for a null-aware 64-bit hash of the columns.

    Spark's built-in hash skips nulls, so on its own it cannot distinguish which column is null.
    """
    return f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in columns)})"


def array_median(array_sql: str) -> str:
    """Build SQL for the median of an array's non-null values as a double, or null if there are none."""
    median_sql = "(get(sorted, int((size(sorted) - 1) / 2)) + get(sorted, int(size(sorted) / 2))) / 2"
    return let("sorted", f"sort_array(array_compact({array_sql}))", median_sql)
