"""Queries that run each operator with its production parameters on a directory of Parquet tables.

Each table is one Parquet file or directory:
``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text),
``embeddings`` (vec_id, embedding, label), ``pages`` (page_id, url) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

import hashlib
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdock.llm.bpe import round_trip
from snapdock.llm.chat import render_per_speaker
from snapdock.llm.decontamination import find_contamination
from snapdock.llm.divergence import audit_sources
from snapdock.llm.embedding_dedup import find_duplicate_embeddings
from snapdock.llm.licence_model import train_licence_model
from snapdock.llm.licences import scan_licences
from snapdock.llm.line_dedup import dedup_lines
from snapdock.llm.packing import tokenize_and_chunk, pack_chunks
from snapdock.llm.simhash import find_near_duplicates
from snapdock.llm.token_store import read_token_store, write_token_store
from snapdock.llm.tokens import TOKEN_DTYPE, tokenizer_path
from snapdock.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from snapdock.llm.url_filter import (
    Rule,
    classify_urls,
    train_segmenter,
    train_url_model,
)
from snapdock.llm.url_topics import build_seed_examples, get_seed_words
from snapdock.llm.vector_codes import compress_vectors, with_label_errors
from snapdock.session import limit_batch_bytes
from snapdock.sources.tables import ensure_min_partitions
from snapdock.storage import create_scratch_folder

STORE_TOKENIZER = "word_bpe_49k.json"
STORE_END_ID = 1
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 2
SEQUENCE_TOKENS = 1024
ROUND_TRIP_TOKENIZER = "word_bpe_49k.json"
SIMHASH_WORDS, SIMHASH_DISTANCE = 3, 3
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    limit_batch_bytes(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "documents"), "doc_id")


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set of documents, whose labels must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    return train_toxicity(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after fuzzy line deduplication, and the number of lines removed."""
    return dedup_lines(read_documents(spark, data_dir).select("doc_id", "text"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families detected in each document's paragraphs, or ``unknown``."""
    return scan_licences(
        read_table(spark, data_dir, "documents"), train_licence_model()
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count at cosine similarity >= 0.9, its connected component, and whether it is kept."""
    return find_duplicate_embeddings(read_table(spark, data_dir, "embeddings"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to a classifier on the words in its URL.

    Word segmentation uses the word frequencies of ``documents``, and the classifier is trained on the seed examples.
    """
    model = train_url_model(
        build_seed_examples(spark),
        train_segmenter(read_documents(spark, data_dir), get_seed_words()),
    )
    classified = classify_urls(read_table(spark, data_dir, "pages"), model, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability", "words"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through a token store and return each one's offset, length and token ID CRC-32."""
    location = create_scratch_folder(spark).location
    write_token_store(
        read_table(spark, data_dir, "documents"),
        location,
        tokenizer_path(STORE_TOKENIZER),
        STORE_END_ID,
    )

    def compute_checksums(token_ids: pa.Array) -> pa.Array:
        ids = token_ids.values.to_numpy().view(TOKEN_DTYPE)
        bounds = token_ids.offsets.to_numpy()
        return pa.array(
            [zlib.crc32(ids[start:stop]) for start, stop in zip(bounds, bounds[1:])],
            pa.int64(),
        )

    crc32 = F.arrow_udf(compute_checksums, "long")("token_ids")
    return read_token_store(spark, location).select(
        "doc_id", "start", "n_tokens", crc32.alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap: the matched word count, matched items and spans to remove."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_exprs = (
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
    )
    return contamination.selectExpr(
        "doc_id", "n_words", "n_hit", *item_exprs, "contaminated", "spans"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest ``doc_id`` in its near-duplicate component."""
    components = find_near_duplicates(
        read_documents(spark, data_dir), SIMHASH_WORDS, SIMHASH_DISTANCE
    )
    return components.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    docs = read_documents(spark, data_dir)
    scored = score_toxicity(docs, toxicity_model(docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def rotated_dialogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as ChatML with a loss mask, once per speaker, with that speaker as the assistant."""
    return render_per_speaker(read_table(spark, data_dir, "conversations"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's token ID CRC-32 and its position in a packed sequence of at most 1024 tokens."""
    tokenizer = tokenizer_path(PACKING_TOKENIZER)
    chunks = tokenize_and_chunk(
        read_documents(spark, data_dir), tokenizer, PACKING_END_ID, SEQUENCE_TOKENS
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's vocabulary divergence from every other source and top ten distinctive terms, by language."""
    return audit_sources(read_documents(spark, data_dir))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's 16-byte code in hex, the per-vector and per-label errors, and the codebook digest."""
    compressed = compress_vectors(
        read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    )
    digest = hashlib.sha256(
        ",".join(map(str, compressed.codebooks.ravel().tolist())).encode()
    ).hexdigest()
    return with_label_errors(compressed.codes).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{digest}' AS codebooks_sha256",
        "n_evaluated",
    )


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token IDs and decoded text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return round_trip(docs, tokenizer_path(ROUND_TRIP_TOKENIZER)).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
