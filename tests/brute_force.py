"""Row-by-row reference implementations of the response log jobs in plain Python, independent of the library."""

import json
import math
import re
import statistics
import string
import struct
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction
from functools import cache
from itertools import groupby, pairwise, permutations, takewhile
from types import SimpleNamespace

import pyarrow as pa

from tests.helpers import END_OF_STREAM_MARKER, read_table_rows

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
INTEGER_BITS = {"byte": 8, "short": 16, "integer": 32, "long": 64}
PRIMITIVE_TYPES = {
    *INTEGER_BITS,
    "boolean",
    "float",
    "double",
    "date",
    "timestamp",
    "binary",
    "string",
}
NUMERIC_TYPES = (int, float, Decimal)
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def text(value):
    return value if isinstance(value, str) else None


def document(response):
    try:
        parsed = json.loads(response.body) if response.answered else None
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def read_listing(response):
    parsed = document(response)
    entries = None if parsed is None else parsed.get("tables", [])
    response.good = response.ok = isinstance(entries, list)
    valid_entries = (
        [e for e in entries if isinstance(e, dict) and isinstance(e.get("table"), str)]
        if response.good
        else []
    )
    response.tables = [
        (entry["table"], text(entry.get("ingestion_type"))) for entry in valid_entries
    ]
    response.names = {name for name, _ in response.tables}


def bounds(resolved):
    return tuple(map(int, re.findall(r"\d+", resolved)))


def read_schema(response):
    parsed = document(response)
    entries = None if parsed is None else parsed.get("columns", [])
    response.good = isinstance(entries, list) and all(
        isinstance(e, dict) and text(e.get("name")) is not None for e in entries
    )
    response.columns = []
    for entry in entries if response.good else []:
        type_name = (text(entry.get("type")) or "").strip().lower()
        match = re.fullmatch(r"decimal\s*\(\s*(\d+)\s*,\s*(\d+)\s*\)", type_name)
        resolved = (
            f"decimal({int(match[1])},{int(match[2])})"
            if match
            else type_name in PRIMITIVE_TYPES and type_name
        )
        column = SimpleNamespace(
            name=entry["name"], declared=text(entry.get("type")), spelling=type_name
        )
        column.type, column.fallback, column.nullable = (
            resolved or "string",
            not resolved,
            bool(entry.get("nullable", True)),
        )
        response.columns.append(column)
    response.by_name = {column.name: column for column in response.columns}
    has_unique_names = (
        len({column.name.translate(ASCII_LOWER) for column in response.columns})
        == len(response.columns)
        > 0
    )
    response.ok = has_unique_names and all(
        1 <= p <= 38 and s <= p
        for p, s in filter(None, (bounds(c.type) for c in response.columns))
    )


def read_metadata(response):
    parsed = document(response)
    response.good = response.ok = parsed is not None
    keys = (parsed or {}).get("primary_keys", [])
    response.primary_keys = (
        keys
        if isinstance(keys, list) and all(isinstance(name, str) for name in keys)
        else None
    )
    response.key = list(dict.fromkeys(response.primary_keys or []))
    response.ingestion_type = text((parsed or {}).get("ingestion_type", "snapshot"))
    response.deletes = bool((parsed or {}).get("supports_deletes"))


def arrow_type_name(arrow_type):
    name = str(
        arrow_type.value_type if pa.types.is_dictionary(arrow_type) else arrow_type
    ).removeprefix("large_")
    if name.startswith("decimal"):
        return f"decimal({arrow_type.precision},{arrow_type.scale})"
    aliases = {"bool": "boolean", "date32": "date", "date64": "date"}
    aliases |= {f"int{bits}": type_name for type_name, bits in INTEGER_BITS.items()}
    name = name.split("[")[0]
    return aliases.get(name, name if name in PRIMITIVE_TYPES else "other")


def to_python_values(column):
    if not pa.types.is_timestamp(column.type):
        return column.to_pylist()
    ticks_per_second = {"s": 1, "ms": 10**3, "us": 10**6, "ns": 10**9}[column.type.unit]
    ticks = column.cast(pa.int64()).to_pylist()
    return [
        (
            None
            if t is None
            else EPOCH + timedelta(microseconds=t * 10**6 // ticks_per_second)
        )
        for t in ticks
    ]


def read_payload(response):
    body = response.body or b""
    response.n_bytes, response.verdict, response.n_batches, response.n_rows = (
        len(body),
        "empty",
        0,
        0,
    )
    response.values, response.types = {}, {}
    if body:
        try:
            reader = pa.ipc.open_stream(body)
            batches = list(reader)
            # The reader consumes the appended end-of-stream marker only if the stream lacks its own.
            padded = pa.BufferReader(body + END_OF_STREAM_MARKER)
            list(pa.ipc.open_stream(padded))
            response.verdict = "whole" if padded.tell() <= len(body) else "unterminated"
            response.n_batches, response.n_rows = len(batches), sum(
                batch.num_rows for batch in batches
            )
            for name, column in zip(
                reader.schema.names,
                pa.Table.from_batches(batches, reader.schema).columns,
            ):
                response.values[name], response.types[name] = to_python_values(
                    column
                ), arrow_type_name(column.type)
        except (pa.ArrowException, OSError):
            response.verdict, response.n_batches, response.n_rows = (
                "corrupt",
                None,
                None,
            )
    response.good = response.ok = response.answered and response.verdict in (
        "empty",
        "whole",
    )


@cache
def load(data_dir):
    """Load the four response logs, deduplicated by ID and sorted by request time."""
    log = SimpleNamespace(connections=read_table_rows(data_dir, "source_connections"))
    parsers = dict(
        listing=read_listing,
        schema=read_schema,
        metadata=read_metadata,
        read=read_payload,
    )
    for endpoint, parse in parsers.items():
        responses = {}
        for row in read_table_rows(data_dir, f"{endpoint}_responses"):
            response = SimpleNamespace(**row, id=row.get("fetch_id", row["run_id"]))
            response.answered = (
                response.http_status is not None and response.http_status < 400
            )
            response.source = (response.connection_id, row.get("table_name"))
            parse(response)
            responses[response.id] = response
        setattr(
            log,
            endpoint,
            sorted(
                responses.values(),
                key=lambda response: (response.requested_at, response.id),
            ),
        )
    log.schema_of, log.metadata_of = (
        {r.id: r for r in responses if r.ok} for responses in (log.schema, log.metadata)
    )
    log.good_reads = [read for read in log.read if read.good]
    log.successes = [
        read
        for read in log.good_reads
        if read.id in log.schema_of and read.id in log.metadata_of
    ]
    return log


def group_by_key(responses, key=lambda response: response.source):
    groups = defaultdict(list)
    for response in responses:
        groups[key(response)].append(response)
    return groups


def newest(responses, key=lambda response: response.source):
    return {key(response): response for response in responses}


def consecutive_pairs(responses):
    return [
        pair for group in group_by_key(responses).values() for pair in pairwise(group)
    ]


def column(read, name):
    return read.values.get(name, [None] * read.n_rows)


def meaning(value):
    if isinstance(value, dict):
        return "struct", tuple(
            sorted((name, meaning(member)) for name, member in value.items())
        )
    if isinstance(value, list):
        return "list", tuple(map(meaning, value))
    if type(value) in NUMERIC_TYPES:
        return "number", Fraction(value) if math.isfinite(value) else str(value)
    return type(value).__name__, value


def to_comparable_rows(read, names):
    return [
        tuple(meaning(column(read, name)[i]) for name in names)
        for i in range(read.n_rows)
    ]


def keys(read, names):
    return [
        None if meaning(None) in key else key for key in to_comparable_rows(read, names)
    ]


def try_cast(value, resolved):
    """Cast the value to the resolved type, or return None if it is incompatible or out of range."""
    python_types = {
        "boolean": bool,
        "date": date,
        "timestamp": datetime,
        "binary": bytes,
        "string": str,
    }
    if resolved in python_types:
        return value if type(value) is python_types[resolved] else None
    if type(value) not in NUMERIC_TYPES:
        return None
    if resolved == "double":
        return float(value)
    if resolved == "float":
        overflows = math.isfinite(value) and abs(value) > 3.4028235e38
        return None if overflows else struct.unpack("f", struct.pack("f", value))[0]
    if not math.isfinite(value):
        return None
    if resolved in INTEGER_BITS:
        limit = 2 ** (INTEGER_BITS[resolved] - 1)
        return int(value) if value == int(value) and -limit <= value < limit else None
    precision, scale = bounds(resolved)
    unscaled = math.floor(abs(Fraction(str(value))) * 10**scale + Fraction(1, 2))
    return (
        Decimal(f"{'-' if value < 0 else ''}{unscaled}e-{scale}")
        if unscaled < 10**precision
        else None
    )


def cast_rows(read, **types):
    return list(
        zip(
            *(
                [try_cast(value, resolved) for value in column(read, name)]
                for name, resolved in types.items()
            )
        )
    )


def total(values):
    non_null = [value for value in values if value is not None]
    return (
        Decimal(f"{int(sum(map(Fraction, non_null)) * 10**4)}e-4") if non_null else None
    )


def current(log, table_name):
    return [
        read
        for read in newest(log.good_reads).values()
        if read.table_name == table_name
    ]


def latest_responses_by_run(log):
    return [
        newest(responses, lambda r: (r.run_id, r.table_name))
        for responses in (log.schema, log.metadata, log.read)
    ]


def ingest_group(log):
    """Yield the expected ingestion results, excluding the free-text error message."""
    listings = newest(log.listing, lambda listing: listing.connection_id)
    by_endpoint = latest_responses_by_run(log)
    for connection in log.connections:
        connection_id, listing = connection["connection_id"], listings.get(
            connection["connection_id"]
        )
        if not (connection["base_url"] and connection["token"]):
            yield connection_id, None, "failed", "options", None
        elif not (listing and listing.good):
            yield connection_id, None, "failed", "listing", None
        else:
            for name in listing.names:
                latest = [
                    responses.get((listing.run_id, name)) for responses in by_endpoint
                ]
                failed_step = next(
                    (
                        step
                        for step, r in zip(["schema", "metadata", "read"], latest)
                        if not (r and r.ok)
                    ),
                    None,
                )
                yield connection_id, name, (
                    "failed" if failed_step else "landed"
                ), failed_step, (None if failed_step else latest[2].n_rows)


def refresh_group(log):
    success_ids = {read.id for read in log.successes}
    for source, reads in group_by_key(log.read).items():
        positions = [i for i, read in enumerate(reads) if read.id in success_ids]
        last_success = reads[positions[-1]] if positions else None
        snapshot = (
            (last_success.id, last_success.requested_at, last_success.n_rows)
            if last_success
            else (None,) * 3
        )
        yield *source, *snapshot, len(positions), len(reads) - len(positions), len(
            reads
        ) - 1 - max(positions, default=-1)


def latest_valid_listings(log):
    return newest([listing for listing in log.listing if listing.good]).values()


def resume_worklist(log):
    by_endpoint = latest_responses_by_run(log)
    snapshot_ids = {source: read.id for source, read in newest(log.successes).items()}
    for listing in latest_valid_listings(log):
        for name in listing.names:
            outcomes = [
                responses[listing.run_id, name].ok
                for responses in by_endpoint
                if (listing.run_id, name) in responses
            ]
            if outcomes != [True] * 3:
                state = (
                    "failed"
                    if False in outcomes
                    else "interrupted" if outcomes else "not_started"
                )
                yield listing.connection_id, name, listing.run_id, state, snapshot_ids.get(
                    (listing.connection_id, name)
                )


def count_key_violations(read, key):
    counts = Counter(keys(read, key))
    n_null = counts.pop(None, 0)
    return (
        n_null,
        sum(n > 1 for n in counts.values()),
        sum(n for n in counts.values() if n > 1),
    )


def ingest_group_checked(log):
    for source, read in newest(log.successes).items():
        columns, key = log.schema_of[read.id].columns, log.metadata_of[read.id].key
        n_nulls = sum(
            column(read, c.name).count(None) for c in columns if not c.nullable
        )
        n_null_keys, _, n_duplicate_rows = (
            count_key_violations(read, key) if key else (0, 0, 0)
        )
        integers = [
            (v, c.type)
            for c in columns
            if c.type in INTEGER_BITS
            for v in column(read, c.name)
            if type(v) is int
        ]
        counts = (
            n_nulls,
            n_null_keys + n_duplicate_rows,
            sum(try_cast(*integer) is None for integer in integers),
        )
        yield *source, read.id, read.n_rows, *counts, (
            "refused" if any(counts) else "landed"
        )


def ingest_table(log):
    types = dict(
        Id="long",
        Name="string",
        Balance="decimal(19,4)",
        CreatedAt="timestamp",
        Active="boolean",
    )
    types |= dict(Location="string", Segment="string")
    for read in newest(
        [
            r
            for r in log.good_reads
            if r.table_name == "Customers" and r.id in log.schema_of
        ]
    ).values():
        declared = log.schema_of[read.id].by_name
        for i in range(read.n_rows):
            values = {
                name: try_cast(column(read, name)[i], declared[name].type)
                for name in types
                if name in declared
            }
            yield read.connection_id, read.id, *(
                try_cast(values.get(name), output_type)
                for name, output_type in types.items()
            )


def expire_snapshots(log):
    actions = {}
    for reads in group_by_key(log.good_reads).values():
        actions |= {
            read.id: action
            for read, action in zip(reversed(reads), ["current", "previous"])
        }
    return [
        (
            r.id,
            *r.source,
            actions.get(r.id, "expired" if r.good else "discarded"),
            r.n_bytes,
        )
        for r in log.read
    ]


def catalog_columns(log):
    for schema in log.schema:
        for i, c in enumerate(schema.columns):
            yield schema.id, i, *schema.source, c.name, c.declared, c.type, c.fallback, c.nullable


def discover_catalog(log):
    schemas, metadata = (
        newest([r for r in responses if r.good])
        for responses in (log.schema, log.metadata)
    )
    for source in (
        (listing.connection_id, name)
        for listing in latest_valid_listings(log)
        for name in listing.names
    ):
        schema_info, properties = (None,) * 3, (None,) * 3
        if schema := schemas.get(source):
            required = [c.name for c in schema.columns if not c.nullable]
            schema_info = (
                [c.name for c in schema.columns],
                [c.type for c in schema.columns],
                required,
            )
        if table_metadata := metadata.get(source):
            properties = (
                table_metadata.primary_keys,
                table_metadata.ingestion_type,
                table_metadata.deletes,
            )
        yield *source, *schema_info, *properties


def key_declaration_audit(log):
    metadata = newest(log.metadata_of.values())
    for source, schema in newest(log.schema_of.values()).items():
        if source in metadata:
            key = metadata[source].key
            unknown = [name for name in key if name not in schema.by_name]
            nullable = [
                name
                for name in key
                if name in schema.by_name and schema.by_name[name].nullable
            ]
            yield *source, len(key), unknown, nullable, bool(
                key
            ) and not unknown and not nullable


def schema_drift(log):
    for old, new in consecutive_pairs(log.schema_of.values()):
        for name in old.by_name | new.by_name:
            before, after, changes = old.by_name.get(name), new.by_name.get(name), []
            if not (before and after):
                changes.append(
                    ("added", None, after.type)
                    if after
                    else ("dropped", before.type, None)
                )
            if before and after and before.type != after.type:
                changes.append(("type", before.type, after.type))
            if before and after and before.nullable != after.nullable:
                changes.append(
                    (
                        "nullability",
                        *(
                            "nullable" if c.nullable else "required"
                            for c in (before, after)
                        ),
                    )
                )
            yield from (
                (new.id, name, change, *new.source, old.id, *values)
                for change, *values in changes
            )


def common_type(types):
    if len(types) == 1:
        return min(types)
    if types <= INTEGER_BITS.keys():
        return max(types, key=INTEGER_BITS.get)
    if types == {"float", "double"}:
        return "double"
    if all(map(bounds, types)):
        integer_digits = max(p - s for p, s in map(bounds, types))
        scale = max(s for _, s in map(bounds, types))
        return (
            f"decimal({integer_digits + scale},{scale})"
            if integer_digits + scale <= 38
            else "string"
        )
    return "string"


def unified_schema(log):
    for table, schemas in group_by_key(
        newest(log.schema_of.values()).values(), lambda schema: schema.table_name
    ).items():
        for name, columns in group_by_key(
            [c for schema in schemas for c in schema.columns], lambda c: c.name
        ).items():
            types = {c.type for c in columns}
            nullable = sum(not c.nullable for c in columns) < len(schemas)
            yield table, name, len(schemas), len(columns), len(types), common_type(
                types
            ), nullable


def type_fallback_report(log):
    schemas = newest([schema for schema in log.schema if schema.good]).values()
    fallbacks = group_by_key(
        [(c.spelling, s.source) for s in schemas for c in s.columns if c.fallback],
        lambda pair: pair[0],
    )
    return [
        (name, len(group), len(set(group)), len({source[0] for _, source in group}))
        for name, group in fallbacks.items()
    ]


def decode_arrow(log):
    types = dict(
        InvoiceId="long",
        LineNo="short",
        CustomerId="integer",
        Quantity="integer",
        Amount="decimal(19,4)",
    )
    for read in log.good_reads:
        if read.table_name == "InvoiceLines":
            for i, row in enumerate(
                cast_rows(read, **types, IssuedOn="date", Note="string")
            ):
                yield read.id, i, read.connection_id, *row


def snapshot_scan_all_types(log):
    types = dict(
        ReadingId="long",
        Valid="boolean",
        Channel="byte",
        Strength="short",
        Pulses="integer",
        Ratio="float",
    )
    types |= dict(
        Reading="double",
        Cost="decimal(38,18)",
        ReadOn="date",
        ReadAt="timestamp",
        Digest="binary",
        Remark="string",
    )
    return [
        (read.connection_id, *row)
        for read in current(log, "DeviceReadings")
        for row in cast_rows(read, **types)
    ]


def as_text(value):
    if isinstance(value, list | dict | bool):
        return json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    return (
        value.hex()
        if isinstance(value, bytes)
        else None if value is None else str(value)
    )


def snapshot_scan_fallback(log):
    names = "Sku Weight Stock Price Fragile ListedOn Shape Tags Box".split()
    for read in current(log, "Articles"):
        yield from (
            (read.connection_id, *map(as_text, row))
            for row in zip(*(column(read, name) for name in names))
        )


def snapshot_scan_join(log):
    customers = {
        read.connection_id: dict(cast_rows(read, Id="long", Name="string"))
        for read in current(log, "Customers")
    }
    for read in current(log, "InvoiceLines"):
        names = customers.get(read.connection_id, {})
        lines = cast_rows(
            read, CustomerId="long", InvoiceId="long", Amount="decimal(38,4)"
        )
        for customer_id, group in group_by_key(lines, lambda line: line[0]).items():
            if customer_id is not None:
                aggregates = (
                    len(group),
                    len({line[1] for line in group} - {None}),
                    total(line[2] for line in group),
                )
                yield read.connection_id, customer_id, customer_id in names, names.get(
                    customer_id
                ), *aggregates


def payload_integrity(log):
    return [
        (r.id, *r.source, r.verdict, r.n_bytes, r.n_batches, r.n_rows)
        for r in log.read
        if r.answered
    ]


def check_not_null(log):
    for read in log.good_reads:
        for c in log.schema_of[read.id].columns if read.id in log.schema_of else []:
            if not c.nullable:
                yield read.id, c.name, *read.source, read.n_rows, column(
                    read, c.name
                ).count(None)


def get_primary_key(log, read):
    return log.metadata_of[read.id].key if read.id in log.metadata_of else []


def check_declared_keys(log):
    return [
        (r.id, *r.source, r.n_rows, *count_key_violations(r, get_primary_key(log, r)))
        for r in log.good_reads
        if get_primary_key(log, r)
    ]


def payload_schema_mismatch(log):
    for read in log.good_reads:
        if read.body and read.id in log.schema_of:
            declared = {c.name: c.type for c in log.schema_of[read.id].columns}
            for name in declared | read.types:
                mismatch = (
                    "missing"
                    if name not in read.types
                    else "extra" if name not in declared else "type"
                )
                if declared.get(name) != read.types.get(name):
                    yield read.id, name, mismatch, declared.get(name), read.types.get(
                        name
                    )


def volume_guard(log):
    for reads in group_by_key(log.good_reads).values():
        yield reads[0].id, *reads[0].source, reads[0].n_rows, None, "first"
        for i, read in list(enumerate(reads))[1:]:
            baseline = statistics.median(
                previous.n_rows for previous in reads[max(0, i - 5) : i]
            )
            verdict = (
                "emptied"
                if read.n_rows == 0 < baseline
                else "shrunk" if read.n_rows < baseline / 2 else "ok"
            )
            yield read.id, *read.source, read.n_rows, baseline, verdict


def column_profile(log):
    for source, read in newest(log.good_reads).items():
        for name, values in read.values.items():
            non_null = [value for value in values if value is not None]
            max_length = (
                max(map(len, non_null), default=None)
                if read.types[name] in ("string", "binary")
                else None
            )
            yield *source, name, read.n_rows, read.n_rows - len(non_null), len(
                set(map(meaning, non_null))
            ), max_length


def unchanged_snapshots(log):
    for old, new in consecutive_pairs(log.good_reads):
        names = sorted(new.values)
        unchanged = sorted(old.values) == names and Counter(
            to_comparable_rows(old, names)
        ) == Counter(to_comparable_rows(new, names))
        yield new.id, *new.source, old.id, unchanged or old.n_rows == new.n_rows == 0


def group_change_counts(log):
    for old, new in consecutive_pairs(log.good_reads):
        if key := get_primary_key(log, new):
            common_columns = [name for name in new.values if name in old.values]
            before, after = (
                {
                    k: row
                    for k, row in zip(
                        keys(r, key), to_comparable_rows(r, common_columns)
                    )
                    if k
                }
                for r in (old, new)
            )
            is_equal = [before[k] == after[k] for k in before if k in after]
            counts = (
                len(after) - len(is_equal),
                is_equal.count(False),
                len(before) - len(is_equal),
                is_equal.count(True),
            )
            yield new.id, *new.source, old.id, *counts


def request_errors(log):
    for endpoint in ("listing", "schema", "metadata", "read"):
        for r in getattr(log, endpoint):
            error_types = {None: "no_response", 404: "token_or_url"}
            error_type = error_types.get(
                r.http_status, "bad_body" if r.answered else "http_error"
            )
            body_text = (
                r.body.decode(errors="replace")
                if isinstance(r.body, bytes)
                else r.body or ""
            )
            if not r.good:
                detail = body_text[:500] if error_type == "http_error" else None
                yield endpoint, r.id, *r.source, r.requested_at, r.http_status, error_type, detail


def run_summary(log):
    by_endpoint = latest_responses_by_run(log)
    by_run = group_by_key(
        log.schema + log.metadata + log.read, lambda response: response.run_id
    )
    reads_by_run = group_by_key(
        [read for read in by_endpoint[2].values() if read.good],
        lambda read: read.run_id,
    )
    for listing in log.listing:
        table_responses = [
            [responses.get((listing.run_id, name)) for responses in by_endpoint]
            for name in listing.names
        ]
        n_completed = sum(
            all(response and response.ok for response in responses)
            for responses in table_responses
        )
        status = (
            "unlisted"
            if not listing.good
            else "complete" if n_completed == len(table_responses) else "partial"
        )
        requests, times = [listing, *by_run[listing.run_id]], [
            read.requested_at for read in reads_by_run[listing.run_id]
        ]
        span_seconds = (
            (max(times) - min(times)) // timedelta(seconds=1) if times else None
        )
        counts = (
            len(table_responses),
            n_completed,
            len(requests),
            sum(not response.ok for response in requests),
        )
        yield listing.run_id, listing.connection_id, listing.requested_at, status, *counts, span_seconds


def table_outages(log):
    for source, reads in group_by_key(log.read).items():
        streaks = [
            [],
            *(list(streak) for _, streak in groupby(reads, lambda read: read.good)),
            [],
        ]
        for before, streak, after in zip(streaks, streaks[1:], streaks[2:]):
            if not streak[0].good:
                last_success_at = before[-1].requested_at if before else None
                recovered_at = after[0].requested_at if after else None
                stale_seconds = (
                    (recovered_at - last_success_at) // timedelta(seconds=1)
                    if before and after
                    else None
                )
                yield streak[0].id, *source, streak[0].requested_at, len(
                    streak
                ), last_success_at, recovered_at, stale_seconds


def transfer_volume(log):
    for connection_day, reads in group_by_key(
        log.read, lambda read: (read.connection_id, read.requested_at.date())
    ).items():
        valid_reads, sizes = [read for read in reads if read.good], [
            read.n_bytes for read in reads
        ]
        counts = len(reads), len(valid_reads), len({read.table_name for read in reads})
        volumes = (
            sum(sizes),
            sum(read.n_bytes for read in reads if not read.good),
            max(sizes),
        )
        yield *connection_day, *counts, *volumes, sum(
            read.n_rows for read in valid_reads
        ), sum(read.elapsed_ms for read in reads)


def stream_group_ingest(log):
    return [
        (*source, r.id, r.requested_at, r.n_rows, len(r.values))
        for source, r in newest(log.good_reads).items()
    ]


def stream_snapshot_archive(log):
    for read in log.good_reads:
        if read.table_name == "Customers" and read.n_rows:
            ids, balances = zip(*cast_rows(read, Id="long", Balance="decimal(38,4)"))
            yield read.id, read.connection_id, read.requested_at, read.n_rows, len(
                set(ids) - {None}
            ), total(balances)


def stream_schema_versions(log):
    for source, schemas in group_by_key(log.schema_of.values()).items():
        versions = group_by_key(
            schemas,
            lambda schema: tuple((c.name, c.type, c.nullable) for c in schema.columns),
        )
        for version, (columns, responses) in enumerate(versions.items(), 1):
            times = responses[0].requested_at, responses[-1].requested_at
            yield *source, version, responses[0].id, *times, len(responses), len(
                columns
            ), responses[-1] is schemas[-1]


def merge_group(log):
    for source, reads in group_by_key(log.successes).items():
        previous_key, is_active, names = None, {}, {}
        for read in reads:
            schema, key = log.schema_of[read.id], sorted(log.metadata_of[read.id].key)
            key = key if key and set(key) <= schema.by_name.keys() else None
            if key is None or key != previous_key:
                is_active, names = {}, {}
            row_keys = (
                range(read.n_rows) if key is None else to_comparable_rows(read, key)
            )
            row_keys = [
                row_key
                for row_key in row_keys
                if key is None or meaning(None) not in row_key
            ]
            is_active = dict.fromkeys(is_active, False) | dict.fromkeys(row_keys, True)
            previous_key, names = key, names | schema.by_name
        n_active = sum(is_active.values())
        yield *source, read.id, "merged" if key else "replaced", n_active, len(
            is_active
        ) - n_active, list(names)


def count_stored_nulls(read, declared):
    """Count a column's nulls after casting to its declared type. String columns accept any value."""
    values = column(read, declared.name)
    return sum(
        (value if declared.type == "string" else try_cast(value, declared.type)) is None
        for value in values
    )


def snapshot_time_travel(log):
    for source, reads in group_by_key(log.successes).items():
        for version, (read, next_read) in enumerate(zip(reads, [*reads[1:], None]), 1):
            columns, period = log.schema_of[read.id].columns, (
                read.requested_at,
                next_read and next_read.requested_at,
            )
            declared = (
                [c.name for c in columns],
                [c.type for c in columns],
                log.metadata_of[read.id].key,
            )
            yield *source, version, read.id, *period, *declared, read.n_rows, [
                count_stored_nulls(read, c) for c in columns
            ]


def stream_schema_evolution(log):
    for source, reads in group_by_key(
        [read for read in log.good_reads if read.id in log.schema_of]
    ).items():
        latest = reads[-1]
        declared = log.schema_of[reads[-1].id].by_name
        for name, columns in group_by_key(
            [c for r in reads for c in log.schema_of[r.id].columns], lambda c: c.name
        ).items():
            n_nulls = (
                count_stored_nulls(latest, declared[name])
                if name in declared
                else latest.n_rows
            )
            yield *source, name, common_type(
                {c.type for c in columns}
            ), name in declared, latest.id, latest.n_rows, n_nulls


def discover_references(log):
    current_reads = newest(
        [read for read in log.good_reads if read.id in log.metadata_of]
    ).values()
    for reads in group_by_key(current_reads, lambda read: read.connection_id).values():
        columns = [
            (
                read,
                name,
                Counter(value for value in values if type(value) in (int, str)),
            )
            for read in reads
            for name, values in read.values.items()
        ]
        for (child, name, child_counts), (parent, key, parent_counts) in permutations(
            columns, 2
        ):
            n_matched = len(child_counts.keys() & parent_counts.keys())
            if (
                get_primary_key(log, parent) == [key]
                and n_matched
                and 2 * n_matched >= len(child_counts)
            ):
                n_orphans = sum(
                    n for value, n in child_counts.items() if value not in parent_counts
                )
                yield *child.source, name, parent.table_name, key, len(
                    child_counts
                ), len(parent_counts), n_matched, n_orphans


def catalog_changes(log):
    for listings in group_by_key(
        [r for r in log.listing if r.good], lambda listing: listing.connection_id
    ).values():
        for previous_names, listing in zip(
            [set(), *(listing.names for listing in listings)], listings
        ):
            for name in previous_names ^ listing.names:
                change = "removed" if name in previous_names else "added"
                yield listing.run_id, name, listing.connection_id, change, listing.requested_at


def target_names(log):
    def sanitize(name):
        sanitized = "".join(
            char.lower() if char.isascii() and char.isalnum() else "_" for char in name
        )
        return sanitized if sanitized[:1].isalpha() else f"t_{sanitized}"

    for listing in latest_valid_listings(log):
        name_counts = Counter(map(sanitize, listing.names))
        for name in listing.names:
            status = (
                "invalid"
                if name in ("", ".", "..")
                else "collision" if name_counts[sanitize(name)] > 1 else "ok"
            )
            yield listing.connection_id, name, sanitize(name), name_counts[
                sanitize(name)
            ], status


def connection_health(log):
    by_connection = group_by_key(log.listing, lambda listing: listing.connection_id)
    for connection in log.connections:
        url = connection["base_url"]
        ssl_option = connection["verify_ssl"]
        listings = by_connection[connection["connection_id"]]
        n_trailing_404s = len(
            list(
                takewhile(
                    lambda listing: listing.http_status == 404, reversed(listings)
                )
            )
        )
        if not (url and connection["token"]):
            state = "misconfigured"
        elif not listings:
            state = "never_ran"
        else:
            state = (
                "token_suspect"
                if n_trailing_404s
                else "ok" if listings[-1].good else "failing"
            )
        verify_ssl = ssl_option is None or ssl_option.strip().lower() not in (
            "false",
            "0",
            "no",
            "off",
            "",
        )
        last_success_at = max(
            (listing.requested_at for listing in listings if listing.good), default=None
        )
        yield connection["connection_id"], url and url.rstrip(
            "/"
        ), verify_ssl, last_success_at, n_trailing_404s, state
