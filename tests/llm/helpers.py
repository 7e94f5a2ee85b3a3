import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])

# Synthetic test data: empty, whitespace-only, non-ASCII and markup-heavy texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "one",
    "Two words",
    "ÄÖÜ Straße İstanbul ΟΔΟΣ 世界 😀😀 é     x　 y\u0085 z",
    "it's  a test,, isn't it?.. 'll 1,234.5 <|endoftext|> a<|endoftext|> .b ,c",
    "nul\x00byte \x1c \x1f and\x0bvertical\x0cfeeds ",
]


def table(spark, rows, schema=DOCUMENTS_SCHEMA, n_partitions=3):
    columns = {
        field.name: [row[position] for row in rows]
        for position, field in enumerate(schema)
    }
    return spark.createDataFrame(pa.table(columns, schema)).repartition(n_partitions)


def documents(spark, texts, n_partitions=3):
    return table(spark, list(enumerate(texts)), n_partitions=n_partitions)


def stored(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def index_by_id(df, key="doc_id"):
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def generate_words(rng: random.Random, n):
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 8)))
        for _ in range(n)
    ]


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = low
    return {node: find_root(node) for node in parents}
