"""Per-stage and end-to-end tests for the corpus pipeline, using a synthetic corpus."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from snapdock.llm import queries
from snapdock.llm.tokens import tokenizer_path
from snapdock.storage import materialize
from tests.llm.helpers import generate_words

RNG = random.Random(0)
VOCABULARY = generate_words(RNG, 3000)


def generate_text(n_words):
    return " ".join(RNG.choices(VOCABULARY, k=n_words))


PASSAGE = generate_text(30)
FOOTER = generate_text(12)
CLEAN_TEXTS = {n: generate_text(60) for n in range(100)}
TOXIC_TEXTS = {
    n: f"{generate_text(20)} you stupid idiot {generate_text(20)} pathetic loser"
    for n in range(100, 140)
}
INJECTED_TEXTS = {
    200: f"{generate_text(40)}\n{FOOTER}",
    201: f"{generate_text(40)}\n{FOOTER}!",
    202: CLEAN_TEXTS[0],
    203: CLEAN_TEXTS[1].replace(" ", "\t ", 30).upper().replace("É", "é"),
    204: f"{generate_text(50)} {PASSAGE}",
    205: f"{generate_text(2000)} {PASSAGE}",
    206: None,
    207: "",
    208: "\n".join(generate_text(150) for _ in range(1000)),
}
TEXTS = CLEAN_TEXTS | TOXIC_TEXTS | INJECTED_TEXTS
EXPECTED_DROPPED_IDS = {
    "toxicity": set(TOXIC_TEXTS),
    "line_dedup": {202},
    "simhash_near_dedup": {203, 207},
    "decontamination": {204},
}
EXPECTED_CHANGED_TEXTS = {
    201: INJECTED_TEXTS[201].split("\n")[0],
    205: INJECTED_TEXTS[205].removesuffix(PASSAGE),
}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    labelled_ids = [*CLEAN_TEXTS, *TOXIC_TEXTS]
    char_counts = [text and len(text) or 0 for text in TEXTS.values()]
    tables = {
        "documents": {
            "doc_id": list(TEXTS),
            "text": list(TEXTS.values()),
            "n_chars": char_counts,
        },
        "labels": {
            "doc_id": labelled_ids,
            "toxic": [int(doc_id in TOXIC_TEXTS) for doc_id in labelled_ids],
        },
        "benchmark": {"item_id": [1], "text": [PASSAGE]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, corpus_dir):
    conflicting_columns = (
        "score",
        "predicted",
        "contaminated",
        "n_lines_removed",
        "component_id",
        "document",
        "a.b",
    )
    docs_df = queries.read_table(spark, corpus_dir, "documents").withColumns(
        {name: F.lit(name) for name in conflicting_columns}
    )
    docs_df, expected_dtypes, expected_ids = (
        docs_df.union(docs_df.filter("doc_id = 5")),
        docs_df.dtypes,
        [*TEXTS, 5],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df, expected_ids = materialize(stage(spark, docs_df, corpus_dir)), [
            n for n in expected_ids if n not in EXPECTED_DROPPED_IDS[name]
        ]
        rows = docs_df.collect()
        assert sorted(row.doc_id for row in rows) == sorted(expected_ids), name
        assert docs_df.dtypes == expected_dtypes and {
            tuple(row)[3:] for row in rows
        } == {conflicting_columns}
    assert {
        row.doc_id: row.text for row in rows if row.text != TEXTS[row.doc_id]
    } == EXPECTED_CHANGED_TEXTS
    assert all(row.n_chars == len(row.text or "") for row in rows)


def test_packed_sequences_match_retained_documents(spark, corpus_dir):
    chunks = []
    for sequence in corpus_pipeline.run(spark, corpus_dir).collect():
        assert sequence.n_tokens <= 1024
        token_arrays = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)
        )
        chunks += zip(
            sequence.doc_ids, sequence.pieces, map(np.ndarray.tolist, token_arrays)
        )
    expected_texts = {
        n: text
        for n, text in TEXTS.items()
        if not any(n in ids for ids in EXPECTED_DROPPED_IDS.values())
    } | EXPECTED_CHANGED_TEXTS
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.PACKING_TOKENIZER))
    expected_token_ids = [
        id_
        for _, text in sorted(expected_texts.items())
        for id_ in (*tokenizer.encode(text or "").ids, 2)
    ]
    assert [
        id_ for _, _, token_ids in sorted(chunks) for id_ in token_ids
    ] == expected_token_ids


def test_each_stage_handles_empty_input(spark, corpus_dir):
    empty_df = materialize(
        queries.read_table(spark, corpus_dir, "documents").filter("doc_id < 0")
    )
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty_df, corpus_dir).collect() == []
