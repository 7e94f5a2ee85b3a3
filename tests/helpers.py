import inspect
import math
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

END_OF_STREAM_MARKER = b"\xff\xff\xff\xff\0\0\0\0"


def to_arrow_stream(table, batch_rows=None, compression=None):
    """Serialize an Arrow table or a dict of columns to Arrow IPC stream bytes."""
    table = pa.table(table) if isinstance(table, dict) else table
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=compression)
    ) as writer:
        writer.write_table(table, max_chunksize=batch_rows)
    return sink.getvalue().to_pybytes()


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def frozen(value):
    """Return a hashable form of the value, normalized so that NaNs compare equal and timestamps are UTC."""
    if isinstance(value, dict):
        return tuple(frozen(member) for member in value.values())
    if isinstance(value, list | tuple):
        return tuple(map(frozen, value))
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def collect_rows(result):
    """Collect the rows of a DataFrame or an Arrow table as tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        c.cast(pa.timestamp("us", "UTC")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return [frozen(row) for row in zip(*(column.to_pylist() for column in columns))]


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        Counter(map(frozen, rows) if isinstance(rows, list) else collect_rows(rows))
        for rows in (actual, expected)
    )
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} surplus: {unexpected[:3]}\n{len(missing)} missing: {missing[:3]}"


def run_sql(sql, data_dir):
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return conn.sql(sql).to_arrow_table()


def read_job_sql(job):
    """Read the SQL file named after the job from the directory containing the job's module."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql").read_text()


def remove_last_checkpoint_commit(warehouse):
    """Simulate a crash after a micro-batch's output is written but before it is committed to the checkpoint."""
    for commits_dir in Path(warehouse.folder.location.removeprefix("file:")).glob(
        "checkpoints/*/commits"
    ):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
