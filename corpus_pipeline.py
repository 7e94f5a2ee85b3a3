"""Convert a table of documents into packed training sequences in five stages.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains ``documents``, ``labels`` and ``benchmark``. Each stage consumes the full output of the previous
one, and every stage except the last preserves its input columns. Null and empty texts are retained unless a filter's
own criteria reject them, empty input produces empty output, and duplicate rows are kept or dropped together. Long
texts are processed in full by every stage and are only split into chunks during packing.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdock.llm import queries
from snapdock.llm.decontamination import find_contamination, remove_spans
from snapdock.llm.line_dedup import dedup_lines
from snapdock.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from snapdock.llm.simhash import find_near_duplicates
from snapdock.llm.tokens import tokenizer_path
from snapdock.llm.toxicity import score_toxicity
from snapdock.operators.joins import exclude_ids
from snapdock.session import build_session
from snapdock.storage import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train the toxicity model on the labelled documents and drop all documents classified as toxic."""
    scored_df = score_toxicity(
        _wrap_documents(docs), queries.toxicity_model(docs, data_dir)
    )
    return _unwrap_documents(scored_df.filter("predicted = 0"))


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove near-duplicate lines, keeping the first occurrence, and update ``n_chars``.

    Documents that become blank as a result are dropped.
    """
    deduped_df = dedup_lines(_wrap_documents(docs)).filter(
        r"n_lines_removed = 0 OR text RLIKE '[^ \\t\\r\\n]'"
    )
    return _unwrap_documents(
        _update_char_counts(deduped_df, F.col("n_lines_removed") > 0)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each SimHash connected component. Texts with no words share one component."""
    components_df = find_near_duplicates(
        docs, queries.SIMHASH_WORDS, queries.SIMHASH_DISTANCE
    )
    return exclude_ids(
        docs,
        materialize(components_df.filter("doc_id != component_id").select("doc_id")),
        "doc_id",
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap and remove the overlapping spans from the rest.

    Documents with no overlap are unchanged.
    """
    contamination_df = find_contamination(
        _wrap_documents(docs), queries.read_table(spark, data_dir, "benchmark")
    )
    has_overlap = F.col("n_hit") > 0
    text = F.when(has_overlap, remove_spans(F.col("text"), F.col("spans"))).otherwise(
        F.col("text")
    )
    return _unwrap_documents(
        _update_char_counts(
            contamination_df.filter("NOT contaminated").withColumn("text", text),
            has_overlap,
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 1024 token ids, each with its source ``doc_ids``."""
    capacity = queries.SEQUENCE_TOKENS
    chunks_df = tokenize_and_chunk(
        docs,
        tokenizer_path(queries.PACKING_TOKENIZER),
        queries.PACKING_END_ID,
        capacity,
    )
    return assemble_sequences(pack_chunks(chunks_df, capacity), capacity)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result in the shared folder for the next stage."""
    docs = queries.read_documents(spark, data_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting the other columns in a struct so operators cannot overwrite them."""
    passthrough_struct = F.struct("*").withField("text", F.lit(None).cast("string"))
    return docs.select("doc_id", "text", passthrough_struct.alias("document"))


def _update_char_counts(wrapped_df: DataFrame, is_changed: Column) -> DataFrame:
    """Recompute ``n_chars``, if the column exists, for documents whose text changed."""
    if "n_chars" not in wrapped_df.schema["document"].dataType.names:
        return wrapped_df
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("document.n_chars"))
    return wrapped_df.withColumn(
        "document", F.col("document").withField("n_chars", n_chars)
    )


def _unwrap_documents(wrapped_df: DataFrame) -> DataFrame:
    return wrapped_df.select(
        F.col("document").withField("text", F.col("text")).alias("document")
    ).select("document.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
