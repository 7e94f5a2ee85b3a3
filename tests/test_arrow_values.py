"""Tests for decoding, conforming and rendering Arrow values, using generated columns. These run without Spark.

The truncated and corrupt streams are synthetic.
"""

import json
from datetime import date, datetime, timezone
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapdock.functions.types import PRIMITIVE_TYPES
from snapdock.sources.conform import (
    arrow_type,
    conform,
    count_nulls,
    payload_type,
    plain,
)
from snapdock.sources.ipc import Payload
from snapdock.sources.render import comparable_text, to_readable_text
from tests import brute_force
from tests.helpers import END_OF_STREAM_MARKER, to_arrow_stream, frozen

thorough_settings = settings(max_examples=300, deadline=None, derandomize=True)

TYPE_NAMES = [
    *PRIMITIVE_TYPES,
    "decimal(19,4)",
    "decimal(38,18)",
    "decimal(3,0)",
    "decimal(2,2)",
]


def decimals(precision, scale):
    limit = 10**precision - 1
    return st.one_of(st.integers(-limit, limit), st.integers(-99, 99)).map(
        lambda unscaled: Decimal(f"{unscaled}e{-scale}")
    )


SCALAR_STRATEGIES = {
    pa.bool_(): st.booleans(),
    pa.int8(): st.integers(-128, 127),
    pa.int32(): st.integers(-(2**31), 2**31 - 1),
    pa.int64(): st.integers(-(2**63), 2**63 - 1),
    pa.uint64(): st.integers(0, 2**64 - 1),
    pa.float32(): st.floats(width=32),
    pa.float64(): st.floats(),
    pa.decimal128(19, 4): decimals(19, 4),
    pa.decimal128(38, 18): decimals(38, 18),
    pa.decimal256(60, 30): decimals(60, 30),
    pa.date32(): st.dates(),
    pa.date64(): st.dates(),
    pa.timestamp("ns"): st.integers(-(2**63) + 1, 2**63 - 1),
    pa.timestamp("ms", "+02:00"): st.integers(-(10**13), 10**13),
    pa.binary(): st.binary(max_size=4),
    pa.binary(2): st.binary(min_size=2, max_size=2),
    pa.string(): st.text(max_size=4),
    pa.large_string(): st.text('a,"\\\n:1s', max_size=4),
    pa.string_view(): st.text(max_size=20),
}
STRING_STRATEGY = st.none() | st.text('a,"\\\n', max_size=2)
NESTED_STRATEGIES = {
    pa.list_(pa.string()): st.lists(STRING_STRATEGY, max_size=2),
    pa.large_list(pa.list_(pa.int8())): st.lists(
        st.none() | st.lists(st.none() | st.integers(0, 1), max_size=2), max_size=2
    ),
    pa.list_(pa.bool_(), 2): st.lists(
        st.none() | st.booleans(), min_size=2, max_size=2
    ),
    pa.struct({'"b': pa.string(), "a": pa.list_(pa.string())}): st.fixed_dictionaries(
        {'"b': STRING_STRATEGY, "a": st.none() | st.lists(STRING_STRATEGY, max_size=2)}
    ),
}


@st.composite
def arrays(draw, kinds):
    """Generate an Arrow array, often a slice of a longer one, since Arrow kernels must respect its offset."""
    dtype = draw(st.sampled_from(list(kinds)))
    values = draw(st.lists(st.none() | kinds[dtype], max_size=12))
    return pa.array(values, dtype).slice(draw(st.integers(0, len(values) // 2)))


@thorough_settings
@given(
    st.lists(arrays(SCALAR_STRATEGIES | NESTED_STRATEGIES), min_size=1, max_size=4),
    st.integers(1, 5),
)
def test_stream_round_trips_for_any_batch_size(columns, batch_size):
    n_rows = min(map(len, columns))
    table = pa.table({f"c{i}": column[:n_rows] for i, column in enumerate(columns)})
    payload = Payload(to_arrow_stream(table, batch_size))
    assert (payload.verdict, payload.n_rows, payload.names) == (
        "whole",
        n_rows,
        table.schema.names,
    )
    for name in payload.names:
        decoded = brute_force.to_python_values(plain(payload.column(name)))
        assert frozen(decoded) == frozen(brute_force.to_python_values(table[name]))


def test_truncated_stream_is_never_reported_as_complete():
    # Both the dictionary and the last batch end with the same bytes as the end-of-stream marker.
    numbers = pa.array([1, 2, 2**32 - 1])
    body = to_arrow_stream(
        {"encoded": numbers.dictionary_encode(), "plain": numbers}, batch_rows=2
    )
    truncated = [Payload(body[:length]) for length in range(1, len(body))]
    assert {payload.verdict for payload in truncated} == {"corrupt", "unterminated"}
    assert [
        payload.n_rows for payload in truncated if payload.verdict == "unterminated"
    ] == [0, 0, 2, 3]
    assert not any(payload.length or payload.names for payload in truncated)
    terminated = [
        Payload(body[:length] + END_OF_STREAM_MARKER)
        for length, payload in enumerate(truncated, 1)
        if payload.verdict != "corrupt"
    ]
    assert [payload.verdict for payload in terminated] == ["whole"] * 4


@pytest.mark.parametrize("byte", [0, 11, 127, 255])
def test_corrupt_bytes_are_handled_without_raising(byte):
    words = pa.array(["é", None]).dictionary_encode()
    body = to_arrow_stream(
        {
            "word": words,
            "box": [{"w": [1]}, None],
            "day": [date.min] * 2,
            "price": [Decimal("1.5")] * 2,
        }
    )
    for position in range(len(body)):
        payload = Payload(body[:position] + bytes([byte]) + body[position + 1 :])
        for name in payload.names:
            values = plain(payload.column(name))
            assert (
                len(comparable_text(values))
                == len(conform(values, "decimal(19,4)"))
                == payload.length
            )


@settings(thorough_settings, max_examples=2000)
@given(arrays(SCALAR_STRATEGIES), st.sampled_from(TYPE_NAMES))
def test_conform_preserves_values_or_returns_null(values, target_type):
    conformed = conform(values, target_type)
    assert conformed.type == arrow_type(target_type)
    expected = [
        brute_force.try_cast(value, target_type)
        for value in brute_force.to_python_values(values)
    ]
    assert frozen(brute_force.to_python_values(conformed)) == frozen(expected)


@pytest.mark.parametrize(
    "values, resolved",
    [
        (pa.array([2**62], pa.timestamp("s")), "timestamp"),
        (pa.array([2**31 - 1], pa.date32()), "date"),
    ],
)
def test_dates_and_timestamps_after_year_9999_become_null(values, resolved):
    assert conform(values, resolved).null_count == 1


@settings(thorough_settings, max_examples=1000)
@given(arrays(SCALAR_STRATEGIES | NESTED_STRATEGIES))
def test_comparable_texts_are_equal_iff_values_are_equal(values):
    pairs = set(
        zip(
            comparable_text(values).to_pylist(),
            map(brute_force.meaning, brute_force.to_python_values(values)),
        )
    )
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({canonical_value for _, canonical_value in pairs})
    )


@pytest.mark.parametrize(
    "number", [0, -3, 100, 2**40, Decimal("0.5"), Decimal(2) ** -18]
)
def test_numbers_compare_by_value_across_numeric_types(number):
    variants = [
        pa.array([float(number)], dtype) for dtype in (pa.float32(), pa.float64())
    ]
    variants += [
        pa.array([Decimal(number)], dtype)
        for dtype in (pa.decimal128(38, 18), pa.decimal256(60, 30))
    ]
    variants += [pa.array([number])] if isinstance(number, int) else []
    assert len({comparable_text(variant)[0].as_py() for variant in variants}) == 1


def test_values_of_different_type_families_never_compare_equal():
    variants = [
        pa.array([10]),
        pa.array(["10"]),
        pa.array([b"\x10"]),
        pa.array([10], pa.date32()),
        pa.array([10], pa.timestamp("us")),
    ]
    assert len({comparable_text(variant)[0].as_py() for variant in variants}) == len(
        variants
    )


@thorough_settings
@given(arrays(NESTED_STRATEGIES))
def test_nested_values_round_trip_through_json(values):
    assert [
        text and json.loads(text) for text in to_readable_text(values).to_pylist()
    ] == values.to_pylist()


@pytest.mark.parametrize(
    "values, text",
    [
        (pa.array([Decimal("1e-18")], pa.decimal128(38, 18)), "0.000000000000000001"),
        (pa.array([date(1, 2, 3)]), "0001-02-03"),
        (
            pa.array(
                [datetime(2025, 1, 1, tzinfo=timezone.utc)], pa.timestamp("s", "+02:00")
            ),
            "2025-01-01 00:00:00.000000Z",
        ),
        (pa.array([b"\xff\0"]), "ff00"),
        (
            pa.array([[float("nan"), float("-inf"), 0.1]], pa.list_(pa.float32())),
            '["NaN","-Infinity",0.1]',
        ),
        (
            pa.array([[("k", b"a")]], pa.map_(pa.string(), pa.binary())),
            '[{"key":"k","value":"61"}]',
        ),
        (pa.array([2**62], pa.duration("s")), f"{2**62}s"),
        (pa.array([90], pa.time32("s")), "00:01:30"),
        (pa.nulls(1), None),
    ],
)
def test_string_fallback_is_lossless(values, text):
    assert to_readable_text(values).to_pylist() == [text]


def test_dictionary_and_run_end_encodings_are_decoded():
    words = pa.array(["a", None, None])
    for encoded in (
        words.dictionary_encode("encode"),
        pa.compute.run_end_encode(words),
    ):
        assert count_nulls(encoded) == 2 and plain(encoded) == words
    assert payload_type(words.dictionary_encode().type) == "string"
    assert payload_type(pa.uint8()) == payload_type(pa.float16()) == "other"
