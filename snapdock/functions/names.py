"""Convert arbitrary source table names into valid catalog identifiers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapdock.functions import sql

# URL and file path normalization removes these segments, so tables with these names cannot be requested.
UNREQUESTABLE_NAMES = ("", ".", "..")

_ILLEGAL_CHAR_PATTERN = "[^A-Za-z0-9]"


def sanitize_table_name(table_name: str) -> str:
    """Lowercase ASCII letters, keep digits and replace every other character with an underscore.

    Adds a ``t_`` prefix if the result does not start with a letter.
    """
    name = re.sub(_ILLEGAL_CHAR_PATTERN, "_", table_name).lower()
    return name if name[:1].isalpha() else f"t_{name}"


def target_name(table_name_col: str) -> Column:
    """Return the column expression equivalent of :func:`sanitize_table_name`."""
    sanitized_sql = sql.ascii_lower(
        f"regexp_replace({table_name_col}, '{_ILLEGAL_CHAR_PATTERN}', '_')"
    )
    return F.expr(
        f"concat(if({table_name_col} RLIKE '^[A-Za-z]', '', 't_'), {sanitized_sql})"
    )
