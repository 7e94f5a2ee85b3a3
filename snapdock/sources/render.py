"""Render Arrow values as text: readable text for columns that fall back to string, canonical text for comparisons."""

from __future__ import annotations

import decimal
import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from snapdock.sources.conform import (
    conform,
    epoch_days,
    epoch_micros,
    type_family,
    plain,
)

_LIST_TYPES = (
    pa.ListType,
    pa.LargeListType,
    pa.FixedSizeListType,
    pa.ListViewType,
    pa.LargeListViewType,
)


def fit(values: pa.Array, resolved_type: str) -> pa.Array:
    """Like :func:`conform`, except that string columns accept values of any type, rendered as readable text."""
    return (
        to_readable_text(values)
        if resolved_type == "string"
        else conform(values, resolved_type)
    )


def to_readable_text(values: pa.Array) -> pa.Array:
    """Render values as plain digits, ISO dates, UTC timestamps, lowercase hex for binary and JSON for nested types."""
    family = type_family(values.type)
    if pa.types.is_decimal(values.type):
        return _rewrite_matching(
            values.cast(pa.string()),
            "E",
            lambda text: format(decimal.Decimal(text), "f"),
        )
    if family == "timestamp":
        return _concat_elementwise(
            epoch_micros(values).view(pa.timestamp("us")).cast(pa.string()), "Z"
        )
    if family == "binary":
        return _render_each(values, bytes.hex)
    if pa.types.is_duration(values.type):
        return _concat_elementwise(
            values.view(pa.int64()).cast(pa.string()), values.type.unit
        )
    if family != "other" or pa.types.is_time(values.type):
        return values.cast(pa.string())
    return (
        _render_nested(values, _to_json_text, sort_members=False)
        if _is_nested(values.type)
        else _render_each(values, str)
    )


def to_canonical_text(values: pa.Array) -> pa.Array:
    """Render text that, within a type family, is equal exactly when the values are, regardless of width or encoding."""
    family = type_family(values.type)
    if pa.types.is_floating(values.type):
        # Adding zero turns -0.0 into 0.0.
        return _rewrite_matching(
            pc.add(values.cast(pa.float64()), 0.0).cast(pa.string()),
            "e",
            _expand_scientific_notation,
        )
    if pa.types.is_decimal(values.type) and values.type.scale > 0:
        return pc.ascii_rtrim(pc.ascii_rtrim(to_readable_text(values), "0"), ".")
    if family == "timestamp":
        return epoch_micros(values).cast(pa.string())
    if family == "date":
        return epoch_days(values).cast(pa.string())
    return (
        _render_nested(values, comparable_text, sort_members=True)
        if _is_nested(values.type)
        else to_readable_text(values)
    )


def comparable_text(values: pa.Array) -> pa.Array:
    """Render canonical text that also distinguishes type families and stays unambiguous when joined with commas."""
    family = type_family(values.type)
    text = to_canonical_text(values)
    if family in ("number", "boolean") or _is_nested(values.type):
        return text
    return _concat_elementwise(
        family[0], pc.binary_length(text).cast(pa.string()), ":", text
    )


def _to_json_text(values: pa.Array) -> pa.Array:
    text = to_readable_text(values)
    if pa.types.is_floating(values.type):
        return _rewrite_matching(
            text, "n", lambda non_finite: f'"{json.dumps(float(non_finite))}"'
        )
    if type_family(values.type) in ("number", "boolean") or _is_nested(values.type):
        return text
    escaped = _rewrite_matching(
        text, r'["\\\x00-\x1f]', lambda raw: json.dumps(raw, ensure_ascii=False)[1:-1]
    )
    return _concat_elementwise('"', escaped, '"')


def _is_nested(arrow_type: pa.DataType) -> bool:
    return isinstance(arrow_type, (*_LIST_TYPES, pa.MapType, pa.StructType))


def _render_nested(
    values: pa.Array, render: Callable[[pa.Array], pa.Array], sort_members: bool
) -> pa.Array:
    """Render lists, maps and structs with JSON-style brackets, applying ``render`` to their child values."""
    if pa.types.is_map(values.type):
        values = values.cast(
            pa.list_(pa.struct([values.type.key_field, values.type.item_field]))
        )
    if pa.types.is_struct(values.type):
        members = list(zip(values.type.names, values.flatten()))
        parts = [
            _concat_elementwise(
                json.dumps(name, ensure_ascii=False) + ":",
                render(plain(member)).fill_null("null"),
            )
            for name, member in (
                sorted(members, key=lambda pair: pair[0]) if sort_members else members
            )
        ]
        text = (
            _concat_elementwise("{", pc.binary_join_element_wise(*parts, ","), "}")
            if parts
            else "{}"
        )
    else:
        lengths = pc.list_value_length(values).fill_null(0).to_numpy()
        items = render(plain(pc.list_flatten(values))).fill_null("null")
        lists = pa.ListArray.from_arrays(np.concatenate([[0], lengths.cumsum()]), items)
        text = _concat_elementwise("[", pc.binary_join(lists, ","), "]")
    return pc.if_else(values.is_valid(), text, None)


def _expand_scientific_notation(text: str) -> str:
    number = float(text)
    return (
        str(int(number)) if number.is_integer() else format(decimal.Decimal(text), "f")
    )


def _concat_elementwise(*parts: pa.Array | str) -> pa.Array:
    return pc.binary_join_element_wise(*parts, "")


def _render_each(values: pa.Array, render: Callable[..., str]) -> pa.Array:
    return pa.array(
        [None if value is None else render(value) for value in values.to_pylist()],
        pa.string(),
    )


def _rewrite_matching(
    text: pa.Array, pattern: str, rewrite: Callable[[str], str]
) -> pa.Array:
    """Apply ``rewrite`` to the values that match ``pattern``. It is not vectorized, so matches should be rare."""
    matches = pc.match_substring_regex(text, pattern).fill_null(False)
    if not matches.true_count:
        return text
    indices = np.arange(len(text))
    indices[matches.to_numpy(zero_copy_only=False)] = len(text) + np.arange(
        matches.true_count
    )
    return pa.concat_arrays([text, _render_each(text.filter(matches), rewrite)]).take(
        indices
    )
