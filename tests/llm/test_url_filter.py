"""Tests for URL rules, word segmentation and the URL classifier. All hosts are synthetic."""

import itertools
import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from snapdock.llm import queries
from snapdock.llm.url_filter import (
    Rule,
    Segmenter,
    classify_urls,
    label_urls_by_rules,
    train_segmenter,
    train_url_model,
)
from snapdock.llm.url_topics import build_seed_examples, get_seed_words
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_words,
    stored,
    table,
)

PAGES_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string())])


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        "A lucky star, a night in the valley; better alphabet soup example",
        "ti thre",
    ]
    corpus_df = documents(spark, [*texts, *EDGE_CASE_TEXTS])
    return train_url_model(
        build_seed_examples(spark), train_segmenter(corpus_df, get_seed_words())
    )


def judged(spark, model, urls, rules=()):
    pages_df = table(spark, list(enumerate(urls)), PAGES_SCHEMA).withColumns(
        {"rule": F.lit(1), "host": F.lit(2)}
    )
    rows = index_by_id(classify_urls(pages_df, model, rules), "page_id")
    return [rows[n] for n in range(len(urls))]


def test_longest_matching_rule_takes_precedence(spark, model):
    cases = {
        "https://a.ORG/x?y#z": ("a.org", "/x", "org/", "allow"),
        "https://casino.org/poker": ("casino.org", "/poker", "org/", "allow"),
        "http://m.example.org/es/1": (
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17#a/b": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "://com/de/x://org/": ("com", "/de/x://org/", "com/de/", "block"),
        "http://Ä.com:80/de/\nx": ("Ä.com:80", "/de/\nx", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = judged(spark, model, list(cases), queries.URL_RULES)
    assert [
        (row["host"], row["path"], row["rule"], row["verdict"]) for row in rows
    ] == list(cases.values())


def test_segments_and_classifies_concatenated_names(spark, model):
    cases = {
        "https://luckystarcasino.example/": "block",
        "https://nightpokerslots.example/": "block",
        "https://star.example/cheap%20viagra": "block",
        "https://valleyschoollibrary.example/": "allow",
        "https://betteralphabetsoup.example/": "allow",
        "https://essexcouncil.example/": "allow",
        "https://www.tibet.net/": "allow",
        "https://www.threads.net/": "allow",
        "https://www.bet.net/100%": "block",
        "https://qzqz.example/" + "q" * 20_000: "allow",
    }
    rows = judged(spark, model, list(cases))
    assert [row["verdict"] for row in rows] == list(cases.values())
    assert rows[0]["words"] == ["lucky", "star", "casino", "example"]


def test_viterbi_finds_minimum_cost_segmentation():
    segmenter = Segmenter({"a": 3.0, "ab": 2.0, "ba": 2.5, "abab": 4.5, "bb": 1.0}, 6.0)

    def compute_min_cost(name):
        return min(
            (
                segmenter._cost(name[:n]) + compute_min_cost(name[n:])
                for n in range(1, len(name) + 1)
            ),
            default=0,
        )

    for name in map("".join, itertools.product("abc", repeat=5)):
        words = segmenter.split(name)
        assert "".join(words) == name and sum(
            map(segmenter._cost, words)
        ) == compute_min_cost(name)


def test_sample_follows_rules_and_otherwise_blocks_only_suspicious_hosts(
    spark, sample_dir
):
    rows = index_by_id(queries.url_verdicts(spark, sample_dir), "page_id")
    pages = stored(sample_dir, "pages")
    assert len(rows) == len(pages)
    for page in pages:
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        matching_rules = [
            r
            for r in queries.URL_RULES
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        rule = max(matching_rules, key=lambda r: len(r.host + r.path), default=None)
        host_verdict = (
            "block" if re.search("casino|bets|pills|adult|ads-|spam", host) else "allow"
        )
        expected = (
            host,
            path,
            rule and rule.host + rule.path,
            rule.verdict if rule else host_verdict,
        )
        assert tuple(rows[page["page_id"]].values())[1:5] == expected


def test_empty_training_data_falls_back_to_prior(spark):
    examples_df = build_seed_examples(spark).limit(0)
    model = train_url_model(examples_df, train_segmenter(table(spark, [])))
    rows = judged(spark, model, ["http://casino.net"] * 2)
    assert [row["block_probability"] for row in rows] == pytest.approx([0.1] * 2)
    assert classify_urls(table(spark, [], PAGES_SCHEMA), model).collect() == []


def test_blocklist_model_generalizes_to_held_out_hosts_and_matches_naive_bayes(spark):
    def generate_hostname(is_blocked):
        return "".join(
            rng.sample([*rng.sample(topics[is_blocked], 2), rng.choice(words)], 3)
        )

    def tokenize(url):
        segmentations = [
            segmenter.split(name)
            for name in re.findall("[a-z]+", url.removeprefix("http://"))
        ]
        return [
            word
            for segments in segmentations
            for word in segments
            if len(segments) == 1 or len(word) > 3
        ]

    rng = random.Random(4)
    words = [
        word for word in generate_words(rng, 500) if word.isascii() and len(word) > 3
    ]
    topics = (words[:60], words[60:100])
    segmenter = train_segmenter(documents(spark, [" ".join(words)]))
    hosts = {f"{generate_hostname(n % 3 == 0)}.example": n % 3 == 0 for n in range(900)}
    urls = [f"http://www.{host}/{rng.choice(words)}" for host in hosts]
    rules = [
        Rule("block" if is_blocked else "allow", host, "/")
        for host, is_blocked in list(hosts.items())[:600]
    ]
    examples_df = label_urls_by_rules(
        table(spark, list(enumerate(urls)), PAGES_SCHEMA), rules
    )
    rows = judged(
        spark, train_url_model(examples_df, segmenter, blocked_share=1 / 3), urls[600:]
    )
    labels = list(hosts.values())
    assert sum(
        (row["verdict"] == "block") == label for row, label in zip(rows, labels[600:])
    ) >= 0.95 * len(rows)

    counts_by_class = [
        Counter(
            t
            for url, label in zip(urls[:600], labels)
            if label == class_id
            for t in tokenize(url)
        )
        for class_id in (0, 1)
    ]
    vocabulary = counts_by_class[0].keys() | counts_by_class[1].keys()
    for url, row in zip(urls[600:], rows):
        known_tokens = [token for token in tokenize(url) if token in vocabulary]
        likelihoods = [
            math.prod(
                (counts[token] + 1) / (counts.total() + len(vocabulary))
                for token in known_tokens
            )
            for counts in counts_by_class
        ]
        assert row["block_probability"] == pytest.approx(
            likelihoods[1] / (likelihoods[1] + 2 * likelihoods[0])
        )


@pytest.mark.parametrize(
    "max_words, expected", [(1, "d"), (2, "d b"), (3, "d b c"), (9, "d b c a")]
)
def test_vocabulary_keeps_most_frequent_words_and_breaks_ties_alphabetically(
    spark, max_words, expected
):
    segmenter = train_segmenter(
        documents(spark, ["d c b a", "d c b", "d"]), max_words=max_words
    )
    assert list(segmenter.costs) == expected.split()
