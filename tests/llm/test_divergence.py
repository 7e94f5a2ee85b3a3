"""Tests for the source divergence audit against Python and SQL reference implementations."""

import random
import re
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapdock.llm import divergence, queries
from snapdock.llm.divergence import AuditConfig, audit_sources, count_terms
from snapdock.llm.pointer_sort import sort_words
from snapdock.llm.texts import to_utf8_buffers
from tests.helpers import assert_same_rows, run_sql, read_job_sql
from tests.llm.helpers import EDGE_CASE_TEXTS, generate_words, stored, table

DOCS_SCHEMA = pa.schema(
    [("lang", pa.string()), ("source", pa.string()), ("text", pa.string())]
)


def extract_terms(text):
    return [
        term.lower().decode()
        for term in re.findall(
            rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode()
        )
    ]


def brute_force_divergence(docs, min_documents=10, n_terms=10):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in docs:
        term_counts[lang or ""][source or ""].update(extract_terms(text))
        doc_freqs[lang or ""].update(set(extract_terms(text)))
    for lang, sources in term_counts.items():
        vocab = [term for term, n in doc_freqs[lang].items() if n >= min_documents]

        def compute_probs(counts):
            total = sum(counts[term] for term in vocab)
            return [
                1 + 10**9 * (counts[term] + 2) // (total + 2 * len(vocab))
                for term in vocab
            ]

        lang_probs, source_probs = compute_probs(sum(sources.values(), Counter())), {
            s: compute_probs(counts) for s, counts in sources.items()
        }
        for source, probs in source_probs.items():
            pair_scores = {
                s: sum((p - q) ** 2 // (p + q) for p, q in zip(probs, source_probs[s]))
                for s in sources
                if s != source
            }
            term_scores = {
                t: (p - q) ** 2 // (p + q)
                for t, p, q in zip(vocab, probs, lang_probs)
                if p > q and sources[source][t]
            }
            for part, scores, limit in (
                ("pair", pair_scores, None),
                ("term", term_scores, n_terms),
            ):
                ranked = sorted(
                    scores, key=lambda item: (-scores[item], item.encode())
                )[:limit]
                yield from (
                    (lang, source, part, item, scores[item], rank)
                    for rank, item in enumerate(ranked, 1)
                )


def generate_docs(n_docs=400):
    rng = random.Random(5)
    words = [*generate_words(rng, 60), "ÉTÉ", "Mixed", "\uffff", "😀", "a1b_c"]
    sources = [None, "", *(f"s{n}" for n in range(9)), *["hot"] * 6]
    texts = (
        " ".join(rng.choices(words, range(1, len(words) + 1), k=rng.randrange(30)))
        for _ in range(n_docs)
    )
    docs = [
        (rng.choice(["en", "en", "de", None]), rng.choice(sources), text)
        for text in texts
    ]
    docs += [("en", "odd", text) for text in EDGE_CASE_TEXTS * 10] + [
        ("en", "mute", "1 2"),
        ("en", "silent", None),
    ]
    return (
        docs
        + [("rare", "a", "few words"), ("rare", "b", "few"), ("alone", "a", "x")]
        + docs[:20]
    )


def assert_sorted(words):
    data, offsets = to_utf8_buffers(pa.array(words, pa.binary()))
    order, run_bounds = sort_words(data, offsets[:-1], offsets[1:])
    assert order.tolist() == sorted(range(len(words)), key=words.__getitem__)
    assert np.diff(run_bounds).tolist() == [
        len(list(run)) for _, run in groupby(sorted(words))
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"a", b"b", b"\xff", b"aaaaaaa", b"aaaaaaaa"]), max_size=6
        ).map(b"".join)
    )
)
def test_sort_words_is_stable_and_uses_byte_order(words):
    assert_sorted(words)


def test_sort_words_handles_long_common_prefixes():
    prefix = b"ab" * 1_000_000
    assert_sorted(
        [
            prefix + b"b",
            prefix,
            b"c",
            prefix + b"a",
            prefix,
            prefix[:-1],
            b"x" * 500,
            b"x" * 500,
        ]
    )


@pytest.mark.parametrize("shard_bytes", [200, 1 << 20])
def test_count_terms_returns_term_and_document_frequencies(spark, shard_bytes):
    docs = generate_docs()
    term_counts = Counter()
    doc_freqs = Counter()
    for lang, source, text in docs:
        term_counts.update(
            (lang or "", source or "", term) for term in extract_terms(text)
        )
        doc_freqs.update(
            (lang or "", source or "", term) for term in set(extract_terms(text))
        )
    expected = [(*key, n, doc_freqs[key]) for key, n in term_counts.items()]
    assert_same_rows(
        count_terms(table(spark, docs, DOCS_SCHEMA), shard_bytes), expected
    )


@pytest.mark.parametrize(
    "audit",
    [
        AuditConfig(),
        AuditConfig(block_sources=3, tile_cells=100),
        AuditConfig(min_documents=1, n_terms=2),
    ],
)
def test_edge_cases_match_brute_force_across_configs(spark, audit):
    docs = [*generate_docs(), ("en", "long", "Two words " * 400_000)]
    conflicting_columns_df = table(spark, docs, DOCS_SCHEMA).withColumns(
        {name: F.lit(1) for name in ("term", "count", "rank", "p")}
    )
    assert_same_rows(
        audit_sources(conflicting_columns_df, audit),
        list(brute_force_divergence(docs, audit.min_documents, audit.n_terms)),
    )


def test_empty_input_returns_no_rows(spark):
    result_df = audit_sources(table(spark, [], DOCS_SCHEMA))
    assert result_df.dtypes[2:] == [
        ("part", "string"),
        ("item", "string"),
        ("value", "bigint"),
        ("rank", "int"),
    ]
    assert result_df.collect() == []


def test_probabilities_are_exact_for_very_large_counts(spark):
    cases = [
        (count, 7 * 10**13 + 1, 10**8)
        for count in (0, 9_223_372_033, 9_223_372_035, 4 * 10**12 + 3)
    ]
    counts_df = spark.createDataFrame(cases, "count long, total long, n_kept long")
    expected = [
        (1 + 10**9 * (count + 2) // (total + 2 * vocab_size),)
        for count, total, vocab_size in cases
    ]
    assert_same_rows(
        counts_df.selectExpr(divergence._probability_sql("count", "total")), expected
    )


def test_sample_matches_brute_force_and_sql(spark, sample_dir):
    docs = [
        (doc["lang"], doc["source"], doc["text"])
        for doc in stored(sample_dir, "documents")
    ]
    result = queries.source_divergence(spark, sample_dir).toArrow()
    assert_same_rows(result, list(brute_force_divergence(docs)))
    assert_same_rows(
        result, run_sql(read_job_sql(queries.source_divergence), sample_dir)
    )
