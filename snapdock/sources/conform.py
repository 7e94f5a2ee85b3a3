"""Cast Arrow columns to their declared types.

A payload may contain wider integers than declared, dictionary-encoded strings or timestamps in any unit and time zone,
while Spark accepts exactly one Arrow type per column. Values that belong to another type family or are out of range
become null; callers detect them by comparing null counts.
"""

from __future__ import annotations

import decimal

import pyarrow as pa
import pyarrow.compute as pc

from snapdock.functions.types import parse_precision_and_scale

_ARROW_TYPES = {
    "boolean": pa.bool_(),
    "byte": pa.int8(),
    "short": pa.int16(),
    "integer": pa.int32(),
    "long": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
    "string": pa.string(),
}
_TYPE_NAMES = {
    **{dtype.id: name for name, dtype in _ARROW_TYPES.items()},
    pa.date64().id: "date",
    **dict.fromkeys(
        (pa.large_binary().id, pa.binary_view().id, pa.binary(1).id), "binary"
    ),
    **dict.fromkeys((pa.large_string().id, pa.string_view().id), "string"),
}

# Supported date range (years 0001 to 9999), in days since the Unix epoch.
_FIRST_DAY, _LAST_DAY = -719_162, 2_932_896
_TICKS_PER_SECOND = {"s": 1, "ms": 10**3, "us": 10**6, "ns": 10**9}
_DECIMAL_CONTEXT = decimal.Context(prec=400, rounding=decimal.ROUND_HALF_UP)


def arrow_type(resolved_type: str) -> pa.DataType:
    return _ARROW_TYPES.get(resolved_type) or pa.decimal128(
        *parse_precision_and_scale(resolved_type)
    )


def payload_type(arrow: pa.DataType) -> str:
    """Return the schema document type name for an Arrow type, or ``other`` if there is none."""
    if pa.types.is_dictionary(arrow):
        return payload_type(arrow.value_type)
    if pa.types.is_decimal(arrow):
        return f"decimal({arrow.precision},{arrow.scale})"
    return _TYPE_NAMES.get(arrow.id, "other")


def type_family(arrow: pa.DataType) -> str:
    """Return the type's family. Casts are only allowed within a family, and all numeric types share one."""
    is_numeric = (
        pa.types.is_integer(arrow)
        or pa.types.is_floating(arrow)
        or pa.types.is_decimal(arrow)
    )
    return "number" if is_numeric else payload_type(arrow)


def plain(*columns: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Decode columns of the same type and concatenate them into one contiguous array."""
    chunks = [
        chunk for column in columns for chunk in getattr(column, "chunks", [column])
    ]
    chunks = chunks or [pa.nulls(0, columns[0].type)]
    if isinstance(chunks[0], pa.DictionaryArray):
        return plain(*(chunk.dictionary_decode() for chunk in chunks))
    if isinstance(chunks[0], pa.RunEndEncodedArray):
        return plain(*map(pc.run_end_decode, chunks))
    if isinstance(chunks[0], pa.ExtensionArray):
        return plain(*(chunk.storage for chunk in chunks))
    return chunks[0] if len(chunks) == 1 else pa.concat_arrays(chunks)


def count_nulls(column: pa.Array | pa.ChunkedArray) -> int:
    """Count nulls, including those in dictionary or run-end encoded values that ``null_count`` misses."""
    is_encoded = isinstance(column.type, pa.DictionaryType | pa.RunEndEncodedType)
    return plain(column).null_count if is_encoded else column.null_count


def epoch_micros(timestamps: pa.Array) -> pa.Array:
    """Convert to microseconds since the Unix epoch, rounding down. Naive timestamps are treated as UTC."""
    ticks = timestamps.view(pa.int64())
    ticks_per_second = _TICKS_PER_SECOND[timestamps.type.unit]
    return (
        _floor_divide(ticks, 1000)
        if ticks_per_second > 10**6
        else pc.multiply(ticks, 10**6 // ticks_per_second)
    )


def epoch_days(dates: pa.Array) -> pa.Array:
    if pa.types.is_date32(dates.type):
        return dates.view(pa.int32())
    return _floor_divide(dates.view(pa.int64()), 86_400_000)


def conform(values: pa.Array, resolved_type: str) -> pa.Array:
    """Cast decoded ``values`` to the Arrow type for ``resolved_type``. Values that cannot be cast become null."""
    target_type = arrow_type(resolved_type)
    if type_family(values.type) != type_family(target_type):
        return pa.nulls(len(values), target_type)
    if resolved_type == "date":
        return (
            _null_out_of_range(epoch_days(values), _FIRST_DAY, _LAST_DAY)
            .cast(pa.int32())
            .view(target_type)
        )
    if resolved_type == "timestamp":
        ticks_per_day = 86_400 * _TICKS_PER_SECOND[values.type.unit]
        ticks = _null_out_of_range(
            values.view(pa.int64()),
            _FIRST_DAY * ticks_per_day,
            (_LAST_DAY + 1) * ticks_per_day - 1,
        )
        return epoch_micros(ticks.view(values.type)).view(target_type)
    if values.type == target_type or type_family(target_type) != "number":
        return values.cast(target_type)
    if pa.types.is_floating(target_type):
        return _to_float(values, target_type)
    if pa.types.is_integer(values.type) and pa.types.is_integer(target_type):
        return _null_out_of_range(values, *_integer_range(target_type)).cast(
            target_type
        )
    return _to_exact_numeric(values, target_type)


def _floor_divide(values: pa.Array, divisor: int) -> pa.Array:
    quotient = pc.divide(values, divisor)
    return pc.subtract(
        quotient, pc.greater(pc.multiply(quotient, divisor), values).cast(pa.int64())
    )


def _integer_range(dtype: pa.DataType) -> tuple[int, int]:
    if pa.types.is_unsigned_integer(dtype):
        return 0, 2**dtype.bit_width - 1
    return -(2 ** (dtype.bit_width - 1)), 2 ** (dtype.bit_width - 1) - 1


def _null_out_of_range(integers: pa.Array, low: int, high: int) -> pa.Array:
    type_min, type_max = _integer_range(integers.type)
    within_lower_bound = pc.greater_equal(
        integers, pa.scalar(max(low, type_min), integers.type)
    )
    within_upper_bound = pc.less_equal(
        integers, pa.scalar(min(high, type_max), integers.type)
    )
    return pc.if_else(pc.and_(within_lower_bound, within_upper_bound), integers, None)


def _to_float(numbers: pa.Array, target_type: pa.DataType) -> pa.Array:
    # Cast decimals via string, since Arrow's direct cast does not always produce the nearest float.
    source = numbers.cast(pa.string()) if pa.types.is_decimal(numbers.type) else numbers
    doubles = source.cast(pa.float64(), safe=False)
    converted = doubles.cast(target_type, safe=False)
    return pc.if_else(
        pc.and_(pc.is_inf(converted), pc.is_finite(doubles)), None, converted
    )


def _to_exact_numeric(numbers: pa.Array, target_type: pa.DataType) -> pa.Array:
    """Cast to a decimal (rounding half away from zero) or an integer (fractional values become null)."""
    if pa.types.is_floating(numbers.type):
        numbers = numbers.cast(pa.float64())
    else:
        try:
            scale = max(getattr(numbers.type, "scale", 0), 0)
            return numbers.cast(pa.decimal256(76, scale)).cast(target_type)
        except pa.ArrowInvalid:
            pass
    return pa.array(
        [
            None if x is None else _to_exact_scalar(x, target_type)
            for x in numbers.to_pylist()
        ],
        target_type,
    )


def _to_exact_scalar(
    number: int | float | decimal.Decimal, target_type: pa.DataType
) -> int | decimal.Decimal | None:
    value = decimal.Decimal(str(number))
    if not value.is_finite():
        return None
    if pa.types.is_integer(target_type):
        low, high = _integer_range(target_type)
        return int(number) if number == int(number) and low <= number <= high else None
    rounded = _DECIMAL_CONTEXT.quantize(
        value, decimal.Decimal(1).scaleb(-target_type.scale)
    )
    return (
        rounded
        if rounded.copy_abs() < 10 ** (target_type.precision - target_type.scale)
        else None
    )
