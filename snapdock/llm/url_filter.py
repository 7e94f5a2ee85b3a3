"""URL filtering with explicit rules, falling back to a word-based classifier for unmatched URLs.

A unigram model segments concatenated names such as ``bestonlinecasino`` using Viterbi search, and multinomial naive
Bayes scores the words in the host and path.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from snapdock.llm.texts import (
    NON_ALPHANUMERIC_BYTES,
    TokenizedTexts,
    dictionary_encode,
    lengths_to_bounds,
    bounds_to_segment_ids,
    shards,
)
from snapdock.storage import materialize

MAX_WORDS = 100_000
MAX_WORD_LENGTH = 20

# Shorter words occur as accidental substrings ("bet" in "tibet"), so they only count when they are the entire name.
MIN_INNER_LETTERS = 4

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_EXTRA_WORDS_SHARE = 0.1
_SMOOTHING = 1.0
_NAME_CACHE_SIZE = 1 << 18

# Fields are ordered so that struct comparison determines rule precedence.
_RANKED_RULE_TYPE = pa.struct(
    {
        "length": pa.int64(),
        "host_length": pa.int64(),
        "verdict": pa.string(),
        "name": pa.string(),
        "path": pa.string(),
    }
)


class Rule(NamedTuple):
    """A rule that matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class Segmenter:
    """Unigram word segmenter. Costs are negative log-probabilities, with a length penalty for unknown words."""

    costs: dict[str, float]
    unknown_cost: float

    def split(self, name: str) -> list[str]:
        """Return the most likely segmentation of ``name`` into words."""
        best = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            starts = range(max(0, end - MAX_WORD_LENGTH), end)
            best.append(
                min(
                    (best[start][0] + self._cost(name[start:end]), start)
                    for start in starts
                )
            )
        words, end = [], len(name)
        while end:
            words.append(name[best[end][1] : end])
            end = best[end][1]
        return words[::-1]

    def _cost(self, word: str) -> float:
        return self.costs.get(word, self.unknown_cost + len(word))


@dataclass(frozen=True)
class UrlModel:
    """Naive Bayes model with prior log-odds of blocking and per-word log-likelihood ratios (0 for unseen words)."""

    segmenter: Segmenter
    prior: float
    evidence: dict[str, float]

    def read(self, name: str) -> tuple[list[str], float]:
        """Segment ``name`` and return its words and the summed log-likelihood ratio of its feature tokens."""
        words = self.segmenter.split(name)
        return words, sum(
            self.evidence.get(word, 0.0) for word in select_feature_tokens(words)
        )


def select_feature_tokens(words: list[str]) -> list[str]:
    """Return the words of a segmented name that are used as classifier features."""
    return [word for word in words if len(words) == 1 or len(word) >= MIN_INNER_LETTERS]


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first ``://``. Both are empty if ``://`` is missing."""
    url = F.make_valid_utf8(url.cast("string"))
    host, path = (
        F.coalesce(F.regexp_extract(url, _URL_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def train_segmenter(
    docs: DataFrame, extra_words: Sequence[str] = (), max_words: int = MAX_WORDS
) -> Segmenter:
    """Build a unigram model from the ``max_words`` most frequent ASCII words in the ``text`` column.

    ``extra_words`` share 10% of the probability mass, so they can be recognized even if absent from the corpus.
    """
    counts_df = docs.selectExpr("string(text) AS text").mapInArrow(
        _count_words, "word string, n long"
    )
    top_words = _get_top_words(
        counts_df.groupBy("word").agg(F.sum("n").alias("n")), max_words
    ).to_pydict()
    total_count = sum(top_words["n"])
    extra_vocabulary = set(extra_words)
    probabilities = {
        word: (1 - _EXTRA_WORDS_SHARE) * n / total_count
        for word, n in zip(top_words["word"], top_words["n"])
    }
    probabilities |= {
        word: probabilities.get(word, 0) + _EXTRA_WORDS_SHARE / len(extra_vocabulary)
        for word in extra_vocabulary
    }
    costs = {
        word: -math.log(probability) for word, probability in probabilities.items()
    }
    return Segmenter(costs, max(costs.values(), default=0.0) + 1)


def train_url_model(
    examples: DataFrame,
    segmenter: Segmenter,
    blocked_share: float = 0.1,
    max_words: int = MAX_WORDS,
) -> UrlModel:
    """Train the classifier on all ``examples`` (``url``, ``blocked``), keeping the ``max_words`` most frequent words.

    ``blocked_share`` sets the prior, as training data rarely reflects the web's class balance. Null labels are skipped.
    """

    def tokenize_names(names: pa.Array) -> pa.Array:
        return pa.array(
            [
                select_feature_tokens(segmenter.split(name))
                for name in names.to_pylist()
            ],
            pa.list_(pa.string()),
        )

    names_df = examples.select(
        "blocked",
        F.explode(_extract_url_names(*parse_host_and_path(F.col("url")))).alias("name"),
    )
    name_counts_df = names_df.groupBy("name").agg(
        F.expr("count_if(blocked) AS b"), F.expr("count_if(NOT blocked) AS a")
    )
    words_df = name_counts_df.withColumn(
        "word",
        F.explode(
            F.arrow_udf(tokenize_names, "array<string>").asNondeterministic()("name")
        ),
    )
    word_counts_df = words_df.groupBy("word").agg(
        F.sum("b").alias("b"), F.sum("a").alias("a")
    )
    top_words = _get_top_words(
        word_counts_df.withColumn("n", F.expr("a + b")).where("n > 0"), max_words
    )
    blocked_counts, allowed_counts = (
        top_words[label].to_numpy() + _SMOOTHING for label in ("b", "a")
    )
    log_ratios = np.log(blocked_counts / blocked_counts.sum()) - np.log(
        allowed_counts / allowed_counts.sum()
    )
    prior = math.log(blocked_share / (1 - blocked_share))
    return UrlModel(
        segmenter, prior, dict(zip(top_words["word"].to_pylist(), log_ratios.tolist()))
    )


def label_urls_by_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return (``url``, ``blocked``) training examples for pages that match a rule, to generalize from a blocklist."""
    matched_df = _with_best_rule(pages.select("url"), rules).where("rule IS NOT NULL")
    return matched_df.selectExpr("row.url", "rule.verdict = 'block' AS blocked")


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Classify each ``url`` and add the result columns to ``pages``, replacing any with the same name.

    ``host`` and ``path`` are the parsed URL components, ``words`` holds their segmented words, and
    ``block_probability`` is the model score. ``rule`` is the host and path of the longest matching rule, or null. Ties
    prefer the longer host, then ``block``. ``verdict`` comes from the matching rule if there is one; otherwise it is
    ``block`` when the probability is at least 0.5 and ``allow`` below that.

    URLs that are null or lack ``://`` get an empty host and path and the prior probability. Rows are classified
    independently, without truncation, deduplication or a shuffle. Empty input produces an empty DataFrame.
    """
    with_rule_df = _with_best_rule(pages, rules)
    scored_df = with_rule_df.withColumn(
        "read",
        _segment_and_score_names(
            _extract_url_names(with_rule_df.host, with_rule_df.path),
            model,
            pages.sparkSession,
        ),
    )
    probability = 0.5 + 0.5 * F.tanh((model.prior + F.col("read.evidence")) / 2)
    output_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": F.col("rule.name"),
        "verdict": F.coalesce(
            "rule.verdict", F.when(probability >= 0.5, "block").otherwise("allow")
        ),
        "words": F.col("read.words"),
        "block_probability": probability,
    }
    row = F.col("row")
    for name, value in output_columns.items():
        row = row.withField(name, value)
    return scored_df.select(row.alias("row")).select("row.*")


def _get_top_words(counts: DataFrame, max_words: int) -> pa.Table:
    """Return the top ``max_words`` rows by ``n``, breaking ties by ascending ``word``.

    A histogram of the counts gives a cutoff for prefiltering. Otherwise every partition would send ``max_words`` rows.
    """
    materialized_df = materialize(counts)
    histogram = (
        materialized_df.groupBy("n")
        .count()
        .orderBy(F.desc("n"))
        .limit(max_words)
        .toArrow()
    )
    min_count = int(
        histogram["n"]
        .to_numpy()[histogram["count"].to_numpy().cumsum() >= max_words]
        .max(initial=0)
    )
    return (
        materialized_df.where(F.col("n") >= min_count)
        .orderBy(F.desc("n"), "word")
        .limit(max_words)
        .toArrow()
    )


def _with_best_rule(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each page as ``row`` with its ``host``, ``path`` and best ``rule``, using one join per domain depth."""
    rules_by_depth = defaultdict(lambda: defaultdict(list))
    for verdict, host, path in rules:
        rules_by_depth[host.count(".") + 1][host].append(
            (len(host + path), len(host), verdict, host + path, path)
        )
    host, path = parse_host_and_path(F.col("url"))
    result_df = pages.select(
        F.struct("*").alias("row"), host.alias("host"), path.alias("path")
    )
    result_df = result_df.withColumn(
        "rule", F.lit(None).cast(from_arrow_type(_RANKED_RULE_TYPE))
    )
    for depth, rules_by_host in rules_by_depth.items():
        columns = {
            "domain": list(rules_by_host),
            "listed": pa.array(rules_by_host.values(), pa.list_(_RANKED_RULE_TYPE)),
        }
        rules_df = F.broadcast(pages.sparkSession.createDataFrame(pa.table(columns)))
        joined_df = result_df.join(
            rules_df, F.substring_index("host", ".", -depth) == F.col("domain"), "left"
        )
        best_rule = F.expr(
            "greatest(rule, array_max(filter(listed, own -> startswith(path, own.path))))"
        )
        result_df = joined_df.withColumn("rule", best_rule).drop("domain", "listed")
    return result_df


def _extract_url_names(host: Column, path: Column) -> Column:
    """Extract lowercased runs of ASCII letters from the URL-decoded host and path."""
    raw_url = F.concat(host, path)
    return F.regexp_extract_all(
        F.lower(F.coalesce(F.try_url_decode(raw_url), raw_url)), F.lit("[a-z]+"), 0
    )


def _segment_and_score_names(
    names: Column, model: UrlModel, spark: SparkSession
) -> Column:
    """Return the segmented ``words`` and summed ``evidence`` for a list of names. Workers cache results by name."""
    broadcast_state = spark.sparkContext.broadcast(
        {"costs": model.segmenter.costs, "evidence": model.evidence, "known": {}}
    )
    unknown_cost = model.segmenter.unknown_cost
    prior = model.prior

    def score_batch(name_lists: pa.Array) -> pa.Array:
        worker_model = UrlModel(
            Segmenter(broadcast_state.value["costs"], unknown_cost),
            prior,
            broadcast_state.value["evidence"],
        )
        if len(cache := broadcast_state.value["known"]) > _NAME_CACHE_SIZE:
            cache.clear()
        name_ids, distinct_names = dictionary_encode(name_lists.flatten())
        results = [
            cache.get(name) or cache.setdefault(name, worker_model.read(name))
            for name in distinct_names.to_pylist()
        ]
        words = pa.array([words for words, _ in results], pa.list_(pa.string())).take(
            name_ids
        )
        bounds = lengths_to_bounds(pc.list_value_length(name_lists).to_numpy())
        log_ratios = np.bincount(
            bounds_to_segment_ids(bounds),
            np.array([weight for _, weight in results])[name_ids],
            len(name_lists),
        )
        words_by_row = pa.ListArray.from_arrays(
            words.offsets.take(bounds), words.values
        )
        return pa.StructArray.from_arrays(
            [words_by_row, log_ratios.astype(float)], ["words", "evidence"]
        )

    return F.arrow_udf(
        score_batch, "struct<words: array<string>, evidence: double>"
    ).asNondeterministic()(names)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in shards(batch["text"], 1 << 22):
            word_ids, vocabulary = dictionary_encode(
                TokenizedTexts.of(
                    batch["text"][row_slice], NON_ALPHANUMERIC_BYTES
                ).values
            )
            counts = pa.record_batch(
                {"word": vocabulary.cast(pa.string()), "n": np.bincount(word_ids)}
            )
            is_valid_length = pc.less_equal(
                pc.binary_length(vocabulary), MAX_WORD_LENGTH
            )
            yield counts.filter(pc.and_(pc.ascii_is_alpha(vocabulary), is_valid_length))
