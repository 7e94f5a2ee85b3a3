"""Generators for small tables of edge-case rows. All data, including tokens and corrupt bodies, is synthetic."""

import json
import random
import re
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from snapdock.sources.tables import SCHEMAS
from tests.helpers import END_OF_STREAM_MARKER, to_arrow_stream

START = datetime(2025, 1, 31, 21, tzinfo=timezone.utc)
NAN, INF = float("nan"), float("inf")

SQL_TO_ARROW_TYPES = {
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(19,4)": pa.decimal128(19, 4),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "string": pa.string(),
    "binary": pa.binary(),
}

TABLE_NAMES = [
    "Customers",
    "customers",
    "InvoiceLines",
    "DeviceReadings",
    "Articles",
    "a/b",
    "a_b",
    "..",
    "",
    "単𝒶 ",
]
TEXTS = [
    "",
    "a",
    "A",
    "a ",
    "null",
    "5",
    "a,b",
    "s1:a",
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "𝒶",
    'say "x"\\\n',
    None,
]
FLAGS = [True, False, None, 0, 1, 0.0, -0.0, "", "false", [], {}, [0], {"a": None}]

STRING_VARIANTS = [
    (dtype, TEXTS)
    for dtype in (pa.string(), pa.large_string(), "dictionary", "dictionary with null")
]
SMALL_IDS = [1, 2, 2, 3, 4, 5, 6, None]
INTEGER = [
    (pa.int32(), [*SMALL_IDS, -1]),
    (pa.int32(), SMALL_IDS),
    (pa.int8(), SMALL_IDS),
    (pa.int64(), [*SMALL_IDS, 128, 2**15, 2**31, -(2**63)]),
    (pa.uint64(), [*SMALL_IDS, 2**64 - 1]),
    (pa.float64(), [1.0, 2.0, 2.5, NAN, None]),
]
DECIMAL_VARIANTS = [
    (
        pa.decimal128(19, 4),
        [
            Decimal("1.5"),
            Decimal("-999999999999999.9999"),
            Decimal(0),
            Decimal(10),
            None,
        ],
    ),
    (pa.decimal128(23, 4), [Decimal("1.5"), Decimal(10**16), Decimal(10), None]),
    (
        pa.decimal128(38, 18),
        [
            Decimal("1e-18"),
            Decimal("0.00005"),
            Decimal("-0.00005"),
            Decimal("1.5"),
            None,
        ],
    ),
    (pa.int64(), [10, 0, 10**17, None]),
]
FLOAT_VARIANTS = [
    (pa.float32(), [0.5, 0.0, -0.0, NAN, INF, None]),
    (pa.float64(), [0.5, 0.1, 0.0, NAN, -INF, 1e300, 3.0, None]),
]
TIMESTAMP_VARIANTS = [
    (pa.timestamp("us", "UTC"), [0, -1, 1_700_000_000_123_456, None]),
    (pa.timestamp("us", "+02:00"), [0, -1, 1_700_000_000_123_456, None]),
    (pa.timestamp("ns"), [999, -1, -1000, 1_700_000_000_123_456_789, None]),
    (pa.timestamp("s"), [0, 1_700_000_000, None]),
]
DATE_VARIANTS = [
    (dtype, [date(1, 1, 1), date(1582, 10, 10), date(2025, 2, 1), None])
    for dtype in (pa.date32(), pa.date64())
]
BINARY_VARIANTS = [
    (dtype, [b"", b"\0\xff", b"a", None]) for dtype in (pa.binary(), pa.large_binary())
]
BOOLEAN_VARIANTS = [(pa.bool_(), [True, False, None])]
LIST_VARIANTS = [
    (list_type(pa.string()), [[], [None], ["a", "b"], ["a,b"], ['"\t'], None])
    for list_type in (pa.list_, pa.large_list)
]
STRUCT_VARIANTS = [
    (
        pa.struct([("w", pa.int32()), ("h", pa.int32())]),
        [{"w": 1, "h": 2}, {"w": None, "h": None}, None],
    ),
    (
        pa.struct([("h", pa.int64()), ("w", pa.int64())]),
        [{"w": 1, "h": 2}, {"w": 2, "h": 1}, None],
    ),
]

# The declared type of each column and the (Arrow type, values) variants that a payload may use for it.
TABLE_SPECS = {
    "Customers": {
        "Id": ("integer", INTEGER),
        "Name": ("string", STRING_VARIANTS),
        "Balance": ("decimal(19,4)", DECIMAL_VARIANTS),
        "CreatedAt": ("timestamp", TIMESTAMP_VARIANTS),
        "Active": ("boolean", BOOLEAN_VARIANTS),
        "Location": ("geography", STRING_VARIANTS),
        "Segment": ("string", STRING_VARIANTS),
    },
    "InvoiceLines": {
        "InvoiceId": ("long", INTEGER),
        "LineNo": ("short", INTEGER),
        "CustomerId": ("integer", INTEGER),
        "Quantity": ("integer", INTEGER),
        "Amount": ("decimal(19,4)", DECIMAL_VARIANTS),
        "IssuedOn": ("date", DATE_VARIANTS),
        "Note": ("string", STRING_VARIANTS),
    },
    "DeviceReadings": {
        "ReadingId": ("long", INTEGER),
        "Valid": ("boolean", BOOLEAN_VARIANTS),
        "Channel": ("byte", INTEGER),
        "Strength": ("short", INTEGER),
        "Pulses": ("integer", INTEGER),
        "Ratio": ("float", FLOAT_VARIANTS),
        "Reading": ("double", FLOAT_VARIANTS),
        "Cost": ("decimal(38,18)", DECIMAL_VARIANTS),
        "ReadOn": ("date", DATE_VARIANTS),
        "ReadAt": ("timestamp", TIMESTAMP_VARIANTS),
        "Digest": ("binary", BINARY_VARIANTS),
        "Remark": ("string", STRING_VARIANTS),
    },
    "Articles": {
        "Sku": ("string", STRING_VARIANTS),
        "Weight": ("int", INTEGER[:-1]),
        "Stock": ("bigint", INTEGER[:-1]),
        "Price": (
            "decimal(10)",
            [(pa.decimal128(10, 0), [Decimal(0), Decimal(-120), None])],
        ),
        "Fragile": ("bit", BOOLEAN_VARIANTS),
        "ListedOn": ("sqldate", DATE_VARIANTS),
        "Shape": ("geometry", BINARY_VARIANTS),
        "Tags": ("array<string>", LIST_VARIANTS),
        "Box": ("struct<w:int,h:int>", STRUCT_VARIANTS),
    },
}
DEFAULT_TABLE_SPEC = {
    "Rate.Value": ("double", FLOAT_VARIANTS),
    "Sort `Order`": ("integer", INTEGER),
    "Label": ("string", STRING_VARIANTS),
}
EDGE_CASE_TYPES = [
    None,
    7,
    "",
    " LONG\t",
    "short",
    "float",
    "\xa0Decimal ( 023 , 04 ) ",
    "decimal(38,0)",
    "ÉTAT x",
    "string",
]


def arrow_schema(table_name):
    fields = re.findall(r"(\w+) (\w+(?:\(.*?\))?)", SCHEMAS[table_name])
    return pa.schema(
        [(name, SQL_TO_ARROW_TYPES[type_name]) for name, type_name in fields]
    )


def write(output_dir, tables):
    """Write a new Parquet part file to each table's directory, so repeated calls append to the table."""
    for table_name, rows in tables.items():
        table_dir = Path(output_dir) / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, arrow_schema(table_name)), part_file)
    return str(output_dir)


def generate_tables(seed):
    rng = random.Random(seed)
    return {
        **_generate_response_log(rng),
        **_generate_snapshots(rng),
        "meter_texts": _generate_meter_texts(rng),
    }


def _generate_column(rng, variants, n_rows):
    dtype, values = rng.choice(variants)
    sampled_values = [rng.choice(values) for _ in range(n_rows)]
    if isinstance(dtype, str):
        return pa.array(sampled_values, pa.string()).dictionary_encode(
            "encode" if "null" in dtype else "mask"
        )
    return pa.array(sampled_values, dtype)


def _generate_payload_table(rng, spec):
    n_rows = rng.choice([0, 1, 1, 2, 5, 9, 14])
    columns = [
        (name, _generate_column(rng, variants, n_rows))
        for name, (_, variants) in spec.items()
        if rng.random() > 0.06
    ]
    if rng.random() < 0.25:
        name = rng.choice([*spec, *map(str.upper, spec), "Extra"])
        columns.append(
            (
                name,
                _generate_column(
                    rng,
                    rng.choice([STRING_VARIANTS, INTEGER[:3], BOOLEAN_VARIANTS]),
                    n_rows,
                ),
            )
        )
    return pa.table([values for _, values in columns], [name for name, _ in columns])


def _perturb_table(rng, table):
    """Shuffle the rows, randomly widen int32 columns and sometimes replace one row with a duplicate of another."""
    indices = rng.sample(range(table.num_rows), table.num_rows)
    if indices and rng.random() < 0.4:
        indices[0] = indices[-1]
    table = table.take(pa.array(indices, pa.int64()))
    widened = [
        c.cast(pa.int64()) if c.type == pa.int32() and rng.random() < 0.5 else c
        for c in table.columns
    ]
    return pa.table(widened, table.schema.names)


def _generate_payload(rng, table):
    body = to_arrow_stream(
        table, rng.choice([None, 1, 4]), rng.choice([None, None, "zstd"])
    )
    # This stream has no end-of-stream marker, but its last value has the same bytes as the marker.
    false_eos_body = to_arrow_stream({"Id": pa.array([2**32 - 1], pa.int64())})[:-8]
    assert false_eos_body.endswith(END_OF_STREAM_MARKER)
    corrupt_bodies = [
        None,
        b"",
        body[:-8],
        body[:-4],
        body[: len(body) // 2],
        b"<html>\xff</html>",
        body + b"tail",
        false_eos_body,
    ]
    return rng.choice(corrupt_bodies) if rng.random() < 0.25 else body


def _document(rng, content):
    text = json.dumps(
        content, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    edge_case_bodies = [
        None,
        "",
        "<html>",
        text[:-1],
        text + " x",
        text + text,
        f"[{text}]",
        "null",
        '"{}"',
        f" \n{text}\t",
        "{}",
    ]
    return rng.choice(edge_case_bodies) if rng.random() < 0.12 else text


def _generate_listing(rng, table_names):
    entries = [
        {"table": name, "ingestion_type": rng.choice(["snapshot", None, 3])}
        for name in table_names
    ]
    entries += rng.sample(
        [
            None,
            5,
            "x",
            [],
            {"table": 7},
            {"name": "x", "hint": {"table": "y"}},
            *entries[:1],
        ],
        3,
    )
    rng.shuffle(entries)
    return {
        "tables": (
            rng.choice([None, {"n": 1}, "[]", []]) if rng.random() < 0.08 else entries
        )
    }


def _generate_schema(rng, spec):
    columns = []
    for name, (declared_type, _) in spec.items():
        column = {
            "name": name,
            "type": (
                rng.choice(EDGE_CASE_TYPES) if rng.random() < 0.08 else declared_type
            ),
        }
        if rng.random() < 0.15:
            column["nullable"] = rng.choice(FLAGS)
        if rng.random() > 0.04:
            columns.append(column)
    first_col = next(iter(spec))
    invalid_columns = [
        {"name": first_col.upper()},
        {"name": 1},
        None,
        {"name": "x", "type": "decimal(39,0)"},
        {"name": "x"},
    ]
    invalid_columns += [
        {"name": "x", "type": type_name}
        for type_name in ("decimal(2,3)", "decimal(0,0)", f"decimal({10**20},1)")
    ]
    if rng.random() < 0.1:
        columns.append(rng.choice(invalid_columns))
    return {"columns": rng.choice([None, [], {}]) if rng.random() < 0.03 else columns}


def _metadata(rng, spec):
    first_col, second_col, *_ = spec
    primary_key_variants = [[first_col]] * 4 + [
        [first_col, second_col],
        [second_col, first_col, second_col],
        [first_col.lower()],
        [],
        None,
        first_col,
        [first_col, 1],
        [None],
    ]
    fields = {
        "primary_keys": rng.choice(primary_key_variants),
        "ingestion_type": rng.choice(["snapshot", "cdc", None, 1]),
        "supports_deletes": rng.choice(FLAGS),
        "cursor_fields": ["x"],
    }
    return {name: value for name, value in fields.items() if rng.random() < 0.85}


def _generate_response_log(rng):
    urls = ["https://a.example", "https://a.example/x//"] * 5 + [
        "///",
        "",
        None,
        "https://a.example",
    ]
    ssl_flags = [None, "", " OFF\t", "n", "f", "No", "0", "true", "\xa0false"]
    connections = [
        dict(
            connection_id=i,
            base_url=url,
            token=f"made-up-token-{i}" if i != 3 else "",
            verify_ssl=ssl_flags[i % len(ssl_flags)],
        )
        for i, url in enumerate(urls)
    ]
    log = {
        f"{endpoint}_responses": []
        for endpoint in ("listing", "schema", "metadata", "read")
    }
    ids = iter(rng.sample(range(1, 10**6), 5000))
    previous_tables = {}

    def log_response(endpoint, row, body, requested_at):
        status = (
            rng.choice([None, 404, 404, 400, 500])
            if rng.random() < 0.1
            else rng.choice([200, 200, 200, 204, 399])
        )
        if (status or 0) >= 400 and rng.random() < 0.7:
            error_page = (
                f"refused made-up-token-{row['connection_id']} "
                + "𝒶é" * rng.choice([0, 400])
            )
            body = (
                rng.choice([error_page, None])
                if endpoint != "read"
                else b"\xed\xa0\x80\xf0\x9d\x92" + error_page.encode()
            )
        row = dict(
            row,
            requested_at=requested_at,
            logged_at=requested_at,
            http_status=status,
            body=body,
            elapsed_ms=rng.randrange(-5, 900),
        )
        log[f"{endpoint}_responses"] += [row] * rng.choice([1, 1, 1, 2, 3])

    for connection_id in [0] * 24 + [1] * 8 + list(range(2, len(urls) - 1)) * 3 + [99]:
        # Sample from a small set of times so that many requests fall in the same hour and some have equal timestamps.
        started_at = START + timedelta(
            hours=rng.choice([0, 1, 2, 3, 5, 27, 500]), minutes=rng.choice([0, 20, 40])
        )
        run = dict(run_id=next(ids), connection_id=connection_id)
        table_names = [
            name
            for name in TABLE_NAMES
            if rng.random() < (0.85 if name in TABLE_SPECS else 0.3)
        ]
        log_response(
            "listing",
            run,
            _document(rng, _generate_listing(rng, table_names)),
            started_at,
        )
        for name in table_names + table_names[: rng.choice([0, 0, 2])]:
            spec = TABLE_SPECS.get(name, DEFAULT_TABLE_SPEC)
            fetch = dict(run, fetch_id=next(ids), table_name=name)
            requested_at = started_at + timedelta(
                microseconds=rng.choice([0, 0, 999_999, 1_500_000])
            )
            previous = previous_tables.get((connection_id, name))
            table = (
                _perturb_table(rng, previous)
                if previous is not None and rng.random() < 0.5
                else _generate_payload_table(rng, spec)
            )
            previous_tables[connection_id, name] = table
            bodies = {
                "schema": _document(rng, _generate_schema(rng, spec)),
                "metadata": _document(rng, _metadata(rng, spec)),
                "read": _generate_payload(rng, table),
            }
            for endpoint, body in bodies.items():
                name_override = (
                    {"table_name": "elsewhere"}
                    if endpoint != "read" and rng.random() < 0.02
                    else {}
                )
                if rng.random() > 0.04:
                    log_response(endpoint, fetch | name_override, body, requested_at)
    for rows in log.values():
        rng.shuffle(rows)
    return {"source_connections": connections, **log}


def _generate_snapshots(rng):
    snapshot_ids = sorted(rng.sample(range(-5, 60), 18))
    log = [
        dict(
            snapshot_id=i,
            taken_at=START
            + timedelta(days=4 * n + rng.choice([0, 0, -9]), hours=rng.choice([0, 4])),
        )
        | dict(complete=n not in (0, 7, 16))
        for n, i in enumerate(snapshot_ids[:-1])
    ]
    amounts = [None, Decimal(0), Decimal("1.25"), Decimal("-999999999999999.9999")]
    dates = [
        None,
        date(1500, 3, 1),
        *(START.date() + timedelta(days=n) for n in range(-40, 80, 7)),
    ]
    domains_by_table = {
        "account_snapshots": dict(
            account_id=[None, *range(40)],
            name=[None, "", "a", "A", "a "],
            segment=[None, "x", "X"],
            parent_id=[None, None, None, 77, *range(40)],
            balance=amounts,
            created_at=[None, START, datetime(1500, 3, 1, tzinfo=timezone.utc)],
            active=[None, True, False],
            location=[None, "p"],
            notes=[None, "", "n\n"],
        ),
        "posting_snapshots": dict(
            document_id=[None, *range(25)],
            line_no=[None, 1, 1, 2, 3],
            account_id=[None, *[1] * 20, *range(45)],
            posted_on=dates,
            amount=amounts,
            currency=[None, "", "EUR", "eur"],
            stage=[None, "open"],
            memo=[None, "open"],
        ),
        "stock_snapshots": dict(
            site_code=[None, "", "s"],
            bin_code=[None, *"abcdefgh"],
            shelf_no=range(9),
            article_code=[None, *"abcdefghijkl"],
            lot_code=[*"abcdefghijklmnop"],
            quantity=[None, -3, 2**31 - 1, 5],
            counted_on=dates,
        ),
    }
    tables = {"snapshot_log": rng.sample(log, len(log))}
    for table_name, column_domains in domains_by_table.items():
        row_ids, tables[table_name] = iter(rng.sample(range(10**6), 10**4)), []
        source_rows = [
            {name: rng.choice(values) for name, values in column_domains.items()}
            for _ in range(60)
        ]
        empty_snapshot_id = rng.choice(snapshot_ids[1:-3])
        for snapshot_id in snapshot_ids:
            for row in rng.sample(source_rows, 8):
                name = rng.choice(list(column_domains))
                row[name] = rng.choice(column_domains[name])
            snapshot_rows = [
                row
                for row in source_rows
                for _ in range(rng.choice([0] + [1] * 8 + [2]))
            ]
            if snapshot_id != empty_snapshot_id:
                tables[table_name] += [
                    dict(row, snapshot_id=snapshot_id, row_id=next(row_ids))
                    for row in snapshot_rows
                ]
        rng.shuffle(tables[table_name])
    return tables


def _generate_meter_texts(rng):
    texts = [None, "", "  ", "\t1", "1\n", " 1 ", "0" * 50 + "1", "00ff" * 5000]
    texts += """0 -0 +7 007 ١ 1_0 1,5 1. .5 0x10 127 128 -128 -32769 2147483648 9223372036854775807 9223372036854775808
        1.0 1d TRUE fAlSe falſe t yes NaN Infinity 1e3 1E-400 1e39 1e309 -1.5e+2 1e 0.00005 -0.00005 0.000049
        999999999999999.99995 999999999999999.99994 0.1 16777217 aB abc 0g
        2025-02-28 2025-02-29 2024-02-29 0000-01-01 0001-01-01 1582-10-10 2025-2-3 9999-12-31
        2025-03-09T23:59:59.9999999 2025-03-09t10:00:00""".split()
    texts += [
        f"2025-03-09 {time}"
        for time in ("02:30:00", "24:00:00", "10:00:60", "10:00:00Z", "10:00")
    ]
    texts += ["2025-02-30 10:00:00", "0002-01-01 00:00:00"]
    columns = arrow_schema("meter_texts").names[1:]
    rows = [dict.fromkeys(columns, text) for text in texts]
    rows += [{name: rng.choice(texts) for name in columns} for _ in range(40)]
    return [dict(row, row_id=row_id) for row_id, row in enumerate(rows)]
