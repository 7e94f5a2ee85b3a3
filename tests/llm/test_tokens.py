"""Tests for the encoder, token store and sequence packing against full-text encoding by the tokenizers library."""

import json
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snapdock.llm import packing, queries, token_store, tokens
from snapdock.llm.token_store import (
    MANIFEST,
    StorageLayout,
    read_token_store,
    write_token_store,
)
from tests.llm.helpers import EDGE_CASE_TEXTS, documents, generate_words, stored, table

TOKENIZER_NAMES = [queries.STORE_TOKENIZER, queries.PACKING_TOKENIZER]
REFERENCE_TOKENIZERS = {
    name: Tokenizer.from_file(tokens.tokenizer_path(name)) for name in TOKENIZER_NAMES
}
ENCODERS = {
    name: tokens.Encoder(tokenizer.to_str(), 7)
    for name, tokenizer in REFERENCE_TOKENIZERS.items()
}
STORE_FILE, PACKING_FILE = map(tokens.tokenizer_path, TOKENIZER_NAMES)
LONG_TEXT = " ".join(generate_words(random.Random(0), 20_000))

FRAGMENTS = [
    *" \n\t\r,.'!1aAzéßΣİ世😀́ \u0085 　\x1c\x00",
    " the",
    "'s",
    "'ll",
    "<|endoftext|>",
    "  ",
]
tricky_texts = st.one_of(
    st.none(), st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
)


def encode_with_reference(name, text, eos_id):
    return [
        *REFERENCE_TOKENIZERS[name].encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


def crc32(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def encoded(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
@given(texts=st.lists(tricky_texts, max_size=6))
@examples(max_examples=400, deadline=None)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert encoded(ENCODERS[name], texts) == [
        encode_with_reference(name, text, 7) for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZER_NAMES)
def test_full_cache_stays_bounded_and_correct(name, monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 300)
    encoder = tokens.Encoder(REFERENCE_TOKENIZERS[name].to_str(), 7)
    rng = random.Random(1)
    for _ in range(5):
        texts = [" ".join(generate_words(rng, 200)), "x" * 500, *EDGE_CASE_TEXTS]
        assert encoded(encoder, texts) == [
            encode_with_reference(name, text, 7) for text in texts
        ]
        assert 200 <= len(encoder._known) <= 300


def test_falls_back_to_full_text_encoding_when_splitting_is_unsupported():
    config = json.loads(REFERENCE_TOKENIZERS[queries.PACKING_TOKENIZER].to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer = Tokenizer.from_str(json.dumps(config))
    texts = ["Hello, big\nworld.", " plain", *EDGE_CASE_TEXTS[1:]]
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert encoded(tokens.Encoder(json.dumps(config), 7), texts) == expected


def test_stored_sample_round_trips_in_order(spark, sample_dir):
    expected, start = [], 0
    for doc in sorted(stored(sample_dir, "documents"), key=lambda doc: doc["doc_id"]):
        ids = encode_with_reference(queries.STORE_TOKENIZER, doc["text"], 1)
        expected.append((doc["doc_id"], start, len(ids), crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.stored_token_ids(spark, sample_dir).collect()))
        == expected
    )


@pytest.mark.parametrize(
    "encoding, in_file",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_store_round_trips_with_configured_layout(
    spark, tmp_path, settings, encoding, in_file
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        *(" ".join(generate_words(random.Random(n), 40)) for n in range(200)),
    ]
    layout = StorageLayout(encoding, row_group_tokens=1000, page_documents=4)
    docs_df = documents(spark, texts).withColumn("offset", F.lit("clash"))
    write_token_store(docs_df, str(tmp_path), STORE_FILE, 1, layout)

    rows = read_token_store(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.token_ids for row in rows] == [
        encode_with_reference(queries.STORE_TOKENIZER, text, 1) for text in texts
    ]
    assert [row.start for row in rows] == np.cumsum(
        [0, *(row.n_tokens for row in rows)]
    )[:-1].tolist()
    manifest = json.loads((tmp_path / MANIFEST).read_text())
    files = [pq.ParquetFile(tmp_path / shard["file"]) for shard in manifest["shards"]]
    assert len(files) > 1
    assert [
        id_ for file in files for id_ in file.read(["doc_id"])["doc_id"].to_pylist()
    ] == list(range(len(texts)))
    for file in files:
        for index in range(file.num_row_groups):
            row_group = file.metadata.row_group(index)
            lengths = file.read_row_group(index)["n_tokens"].to_pylist()
            assert sum(lengths[:-1]) < 1000 and (
                sum(lengths) >= 1000 or index == file.num_row_groups - 1
            )
            assert (
                row_group.column(0).has_column_index
                and row_group.column(4).has_offset_index
            )
            assert in_file in row_group.column(4).encodings


def test_read_uses_predicate_pushdown_and_column_pruning(spark, tmp_path):
    write_token_store(
        documents(spark, ["a b", "c", "d e f"]), str(tmp_path), STORE_FILE, 1
    )
    filtered_df = (
        read_token_store(spark, str(tmp_path))
        .filter("doc_id = 2")
        .select("start", "n_tokens")
    )
    assert filtered_df.collect() == [(5, 4)]
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,2)" in plan and "token_ids" not in plan


def test_store_preserves_duplicate_and_null_ids_and_supports_overwrite(spark, tmp_path):
    write_token_store(
        table(spark, [(5, "a"), (5, "a"), (None, "b c")]), str(tmp_path), STORE_FILE, 1
    )
    store_df = read_token_store(spark, str(tmp_path)).select("start", "doc_id")
    assert sorted(map(tuple, store_df.collect())) == [(0, None), (3, 5), (5, 5)]
    write_token_store(table(spark, []), str(tmp_path), STORE_FILE, 1)
    assert read_token_store(spark, str(tmp_path)).collect() == []
    assert list(Path(tmp_path).glob("shard-*"))


def test_read_ignores_partial_files_from_failed_task_attempts(
    spark, tmp_path, monkeypatch
):
    original_row_groups = token_store._row_groups

    def fail_first_attempt(encoded_batches, row_group_tokens):
        for row_group in original_row_groups(encoded_batches, row_group_tokens):
            yield row_group
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")

    monkeypatch.setattr(token_store, "_row_groups", fail_first_attempt)
    write_token_store(
        documents(spark, ["a b"] * 50),
        str(tmp_path),
        STORE_FILE,
        1,
        StorageLayout(row_group_tokens=9),
    )
    rows = read_token_store(spark, str(tmp_path)).select("doc_id", "start").collect()
    assert sorted(map(tuple, rows)) == [(n, 3 * n) for n in range(50)]
    assert len(list(tmp_path.glob("shard-*"))) == 2 * len(
        json.loads((tmp_path / MANIFEST).read_text())["shards"]
    )


def brute_force_best_fit(lengths, capacity):
    """Return the sorted remaining bin capacities after best-fit packing, scanning every bin for each item."""
    remaining = []
    for length in lengths:
        candidates = [space for space in remaining if space >= length]
        remaining.append(
            (
                remaining.pop(remaining.index(min(candidates)))
                if candidates
                else capacity
            )
            - length
        )
    return sorted(remaining)


@given(data=st.data(), capacity=st.sampled_from([1, 2, 7, 8, 100, 1024]))
@examples(deadline=None)
def test_segment_tree_best_fit_matches_brute_force(data, capacity):
    lengths = data.draw(st.lists(st.integers(1, capacity), max_size=60))
    bin_loads = defaultdict(int)
    for length, bin_id, offset in zip(
        lengths, *packing.pack_best_fit(lengths, capacity)
    ):
        assert offset == bin_loads[bin_id]
        bin_loads[bin_id] += length
    assert sorted(capacity - n for n in bin_loads.values()) == brute_force_best_fit(
        lengths, capacity
    )


def count_contiguous_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_sample_is_chunked_only_when_needed_and_packed_by_best_fit(spark, sample_dir):
    expected = []
    for doc in stored(sample_dir, "documents"):
        ids = encode_with_reference(queries.PACKING_TOKENIZER, doc["text"], 2)
        offsets = [0, *range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)]
        expected += [
            (doc["doc_id"], n, a, b - a, crc32(ids[a:b]))
            for n, (a, b) in enumerate(zip(offsets, offsets[1:]))
        ]
    rows = queries.packed_pieces(spark, sample_dir).collect()
    assert sorted(tuple(row)[:5] for row in rows) == sorted(expected)
    lengths = sorted((row.length for row in rows), reverse=True)
    assert count_contiguous_sequences(rows, 1024) == len(
        brute_force_best_fit(lengths, 1024)
    )


def test_documents_round_trip_through_sharded_packing(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        *(" ".join(generate_words(random.Random(n), n % 30)) for n in range(300)),
    ]
    chunks_df = packing.tokenize_and_chunk(documents(spark, texts), PACKING_FILE, 2, 64)
    packed_df = packing.pack_chunks(
        chunks_df.withColumns(
            {"offset": F.lit("clash"), "own": F.lit(1), "a.b": F.lit(2)}
        ),
        64,
        100,
    )
    rows = packed_df.collect()
    assert {(row.own, row["a.b"]) for row in rows} == {(1, 2)}
    assert (
        count_contiguous_sequences(rows, 64)
        <= 1.02 * sum(row.length for row in rows) / 64
    )

    chunks_by_doc = defaultdict(dict)
    for sequence in packing.assemble_sequences(packed_df, 64).collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) == sequence.n_tokens == sum(sequence.lengths)
        for doc_id, chunk_index, chunk in zip(
            sequence.doc_ids,
            sequence.pieces,
            np.split(ids, np.cumsum(sequence.lengths)),
        ):
            chunks_by_doc[doc_id][chunk_index] = chunk.tolist()
    for doc_id, text in enumerate(texts):
        ids = [
            id_ for _, chunk in sorted(chunks_by_doc[doc_id].items()) for id_ in chunk
        ]
        assert ids == encode_with_reference(queries.PACKING_TOKENIZER, text, 2)


def test_packing_preserves_duplicates_and_handles_empty_input(spark):
    def pack_documents(rows):
        return packing.pack_chunks(
            packing.tokenize_and_chunk(table(spark, rows), PACKING_FILE, 2, 4), 4
        ).collect()

    rows = pack_documents([(1, "a"), (1, "a"), (None, None), (1, "a b c")])
    assert (
        sorted(row.length for row in rows) == [1, 2, 2, 4]
        and count_contiguous_sequences(rows, 4) == 3
    )
    assert pack_documents([]) == []


def test_oversized_chunk_raises_error(spark):
    with pytest.raises(Exception, match="1 to 4 tokens"):
        packing.pack_chunks(
            spark.sql("SELECT 1L AS doc_id, 0 AS piece, 5L AS length"), 4
        )


def test_sharded_packing_has_low_overhead_and_is_independent_of_partitioning(spark):
    def get_sequence_members(n_partitions, chunks_per_shard):
        length_expr = "1 + pmod(xxhash64(id, 1), 700) AS length"
        chunks_df = spark.range(0, 6000, numPartitions=n_partitions).selectExpr(
            "id AS doc_id", "0 AS piece", length_expr
        )
        members_df = (
            packing.pack_chunks(chunks_df, 1024, chunks_per_shard)
            .groupBy("sequence_id")
            .agg(F.collect_list("doc_id"))
        )
        return {frozenset(doc_ids) for _, doc_ids in members_df.collect()}

    sharded = get_sequence_members(2, 2000)
    assert (
        sharded == get_sequence_members(5, 2000)
        and len(sharded) <= len(get_sequence_members(2, 6000)) + 3
    )
