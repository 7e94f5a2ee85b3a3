"""Seed examples for bootstrapping the URL classifier when no labeled URLs are available."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# URL keywords typical of sites to exclude from a training corpus, by topic.
BLOCKED_TOPICS = {
    "gambling": "casino casinos poker bet bets betting slots roulette jackpot gambling lottery blackjack bookie win",
    "adult": "adult porn porno xxx sex sexy nude nudes escort escorts erotic fetish hentai cams hookup",
    "pills": "pills pill viagra cialis steroids rx meds tramadol xanax cheap",
    "spam": "spam scam phishing malware backlinks clickbait giveaway prize payday replica",
    "tracking": "ads adserver adverts banners popup popunder track tracker tracking affiliate clicks",
    "piracy": "warez torrent torrents crack cracks keygen pirate nulled",
}

# URL keywords typical of benign sites, by topic.
ALLOWED_TOPICS = {
    "news": "news times daily post herald journal press report weather world local article articles",
    "learning": "university school college library research science history math course courses education wiki",
    "software": "docs code software open source developer data project forum help support",
    "living": "recipes cooking garden farm travel home family health hospital clinic sport field",
    "culture": "books music art museum film theatre photo gallery poetry stories",
    "public": "city county council government law court bank energy transport essex sussex",
}

# Generic words used by both blocked and allowed sites.
COMMON_WORDS = (
    "the my best top free online web net shop blog club hub page info live new".split()
)


def build_seed_examples(spark: SparkSession) -> DataFrame:
    """Build synthetic ``(url, blocked)`` rows: one host per common word and topic word pair, with a same-topic path."""
    examples = [
        {
            "url": f"https://{prefix}{word}/{words[(index + offset) % len(words)]}",
            "blocked": blocked,
        }
        for blocked, topics in ((True, BLOCKED_TOPICS), (False, ALLOWED_TOPICS))
        for words in map(str.split, topics.values())
        for index, word in enumerate(words)
        for offset, prefix in enumerate(COMMON_WORDS)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(examples))


def get_seed_words() -> list[str]:
    return " ".join(
        [*BLOCKED_TOPICS.values(), *ALLOWED_TOPICS.values(), *COMMON_WORDS]
    ).split()
