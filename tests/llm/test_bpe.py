"""Test BPE encoding and decoding against the tokenizers library and a brute-force merge implementation."""

import base64
import hashlib
import json
import random
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from snapdock.llm import bpe, queries
from snapdock.llm.bpe import BpeCodec, decode_ids, encode_texts, round_trip
from snapdock.llm.merge_tree import MergeTable, merge_words
from snapdock.llm.texts import lengths_to_bounds
from snapdock.llm.tokens import tokenizer_path
from snapdock.llm.vocabularies import ranks_to_tokenizer_json
from tests.llm.helpers import EDGE_CASE_TEXTS, index_by_id, documents, stored, table

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
FRAGMENTS = [
    *"ab '.,\n\t1é世Σİ\u0301\xa0\u2028\x1c",
    "the",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
]

# Pre-tokenization regex that byte-level vocabularies use to split text into words.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

parametrize_tokenizers = pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])


def load_tokenizer_definition(name):
    return json.loads(Path(tokenizer_path(name)).read_text())


@cache
def codec_and_library(name):
    definition = json.dumps(load_tokenizer_definition(name))
    return BpeCodec(definition), Tokenizer.from_str(definition)


def assert_matches_reference_tokenizer(codec, reference, texts):
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def brute_force_bpe_merge(word, merges):
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
    while candidates := [
        (ranks[pair], position)
        for position, pair in enumerate(pairwise(word))
        if pair in ranks
    ]:
        rank, position = min(candidates)
        word = [*word[:position], merges[rank][2], *word[position + 2 :]]
    return word


@pytest.mark.parametrize("n_words", [0, 3, 600])
def test_merge_tree_merges_leftmost_lowest_rank_pair(n_words):
    rng = random.Random(n_words)
    # Shuffled ranks let a merge create a pair of a lower rank than its own.
    merges = [
        (rng.randrange(min(new_id, 6)), rng.randrange(min(new_id, 6)), new_id)
        for new_id in range(2, 60)
    ]
    rng.shuffle(merges)
    words = [
        rng.choices(range(6), k=rng.choice([0, 1, 2, 3, 4, 7, 8, 9, 70]))
        for _ in range(n_words)
    ]
    symbols = np.array([symbol for word in words for symbol in word], int)
    ids, bounds = merge_words(
        symbols,
        lengths_to_bounds(np.array(list(map(len, words)), int)),
        MergeTable(merges),
    )
    assert [ids[a:b].tolist() for a, b in pairwise(bounds)] == [
        brute_force_bpe_merge(word, merges) for word in words
    ]


@parametrize_tokenizers
@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map(
            "".join
        ),
        max_size=8,
    )
)
def test_encode_and_decode_match_reference_for_arbitrary_text(name, texts):
    assert_matches_reference_tokenizer(*codec_and_library(name), texts)


@parametrize_tokenizers
def test_very_long_words_are_merged_without_splitting(name):
    letters = "".join(random.Random(1).choices("etaoinshré", k=100_000))
    assert_matches_reference_tokenizer(
        *codec_and_library(name),
        ["a" * 50_001, letters, "!" * 20_000, " " * 20_000 + "x"],
    )


@parametrize_tokenizers
@pytest.mark.parametrize("skip", [False, True])
def test_decode_matches_reference_for_arbitrary_ids(name, skip):
    codec, reference = codec_and_library(name)
    rng = random.Random(2)
    id_pool = [
        *range(300),
        *rng.sample(range(49_000), 100),
        49_406,
        49_407,
        50_256,
        60_000,
    ]
    sequences = [rng.choices(id_pool, k=rng.randrange(12)) for _ in range(2000)]
    assert codec.decode(
        pa.array(sequences), skip
    ).to_pylist() == reference.decode_batch(sequences, skip_special_tokens=skip)


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_STRETCHES", 3)
    codec = BpeCodec(json.dumps(load_tokenizer_definition(WORD_LEVEL)))
    for _ in range(2):
        assert_matches_reference_tokenizer(
            codec, codec_and_library(WORD_LEVEL)[1], EDGE_CASE_TEXTS
        )


def test_split_sensitive_tokenizer_receives_unsplit_texts():
    definition = load_tokenizer_definition(BYTE_LEVEL)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    assert_matches_reference_tokenizer(
        BpeCodec(json.dumps(definition)),
        Tokenizer.from_str(json.dumps(definition)),
        EDGE_CASE_TEXTS,
    )


def test_ignores_truncation_and_padding_in_tokenizer_file():
    reference = codec_and_library(WORD_LEVEL)[1]
    fixed_length_tokenizer = Tokenizer.from_str(reference.to_str())
    fixed_length_tokenizer.enable_truncation(3)
    fixed_length_tokenizer.enable_padding(length=8)
    assert_matches_reference_tokenizer(
        BpeCodec(fixed_length_tokenizer.to_str()), reference, EDGE_CASE_TEXTS
    )


@pytest.mark.parametrize(
    "options", [{}, {"fuse_unk": True}, {"ignore_merges": True}], ids=str
)
def test_unknown_character_and_whole_word_handling_matches_reference(options):
    vocabulary = {
        token: n for n, token in enumerate(["?", "a", "b", "ab", "ba", "?a", "abab"])
    }
    reference = Tokenizer(
        models.BPE(
            vocabulary, [("a", "b"), ("?", "a"), ("ab", "ab")], unk_token="?", **options
        )
    )
    reference.pre_tokenizer, rng = pre_tokenizers.WhitespaceSplit(), random.Random(3)
    texts = [
        "".join(rng.choices("aabbx世? ", k=rng.randrange(12))) for _ in range(2000)
    ]
    assert_matches_reference_tokenizer(BpeCodec(reference.to_str()), reference, texts)


def build_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "ranked", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("seed", range(5))
def test_merges_derived_from_random_ranks_match_tiktoken(seed):
    rng = random.Random(seed)
    multibyte_tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randrange(2, 7))) for _ in range(60)
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([byte]) for byte in range(256)), *multibyte_tokens]
        )
    }
    texts = ["".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(2000)]
    ids = BpeCodec(ranks_to_tokenizer_json(ranks)).encode(pa.array(texts))
    assert ids.to_pylist() == list(
        map(build_tiktoken_encoding(ranks).encode_ordinary, texts)
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_rank_file_matches_tiktoken_and_round_trips(spark, sample_dir, name):
    entries = map(str.split, Path(tokenizer_path(name)).read_text().splitlines())
    reference = build_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in entries}
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(FRAGMENTS),
        *(doc["text"] for doc in stored(sample_dir, "documents")),
    ]
    actual = (
        round_trip(documents(spark, texts).coalesce(1), tokenizer_path(name))
        .toArrow()
        .to_pylist()
    )
    assert len(actual) == len(texts)
    for row in actual:
        assert (row["token_ids"], row["decoded"]) == (
            reference.encode_ordinary(row["text"] or ""),
            row["text"] or "",
        )


def test_rejects_unsupported_tokenizer_before_running_tasks(spark, tmp_path):
    definition = load_tokenizer_definition(WORD_LEVEL)
    definition["model"]["dropout"] = 0.1
    (tmp_path / "other.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="dropout"):
        encode_texts(documents(spark, ["x"]), str(tmp_path / "other.json"))


def test_byte_level_round_trip_preserves_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "long text, " * 300_000]
    path = tokenizer_path(BYTE_LEVEL)
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    docs_df = table(spark, rows).withColumns(
        {"token_ids": F.lit("clash"), "decoded": F.lit(1)}
    )
    for result_df in (
        decode_ids(encode_texts(docs_df, path), path),
        round_trip(docs_df, path),
    ):
        assert result_df.columns == docs_df.columns
        assert (
            result_df.selectExpr(
                "count(*)", "count_if(decoded = coalesce(text, ''))"
            ).first()
            == (len(rows),) * 2
        )
    assert round_trip(documents(spark, []), path).collect() == []


def test_null_and_unknown_ids_are_skipped(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([64, None, -5, 2**40, 65],)], "token_ids array<bigint>"
    )
    assert [
        row.decoded for row in decode_ids(ids_df, tokenizer_path(BYTE_LEVEL)).collect()
    ] == ["", "", "ab"]


def test_sample_data_digests_match_reference(spark, sample_dir):
    reference = codec_and_library(WORD_LEVEL)[1]
    actual = index_by_id(queries.bpe_digests(spark, sample_dir))
    docs = stored(sample_dir, "documents")
    assert len(actual) == len(docs)
    for doc in docs:
        ids = reference.encode(doc["text"] or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        assert list(actual[doc["doc_id"]].values()) == [
            doc["doc_id"],
            len(ids),
            *digests,
        ]
