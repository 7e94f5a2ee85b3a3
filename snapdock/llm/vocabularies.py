"""Load BPE vocabularies from tokenizer files or rank files as tokenizer JSON.

A rank file (``.tiktoken``) maps byte strings to ids and has no merge list: any adjacent pair that forms a token can
merge, lowest id first. Surrounding text cannot change the merge order within a token, so each token is only ever
produced by one pair. Sorting those pairs by token rank gives a merge list that produces the same ids.
"""

from __future__ import annotations

import base64
from itertools import pairwise
from pathlib import Path

from tokenizers import Tokenizer, decoders, models, pre_tokenizers

RANK_FILE_SUFFIX = ".tiktoken"

# Byte-level vocabularies map these bytes to themselves and all others to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def bytes_to_unicode() -> dict[int, str]:
    unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    return {byte: chr(byte) for byte in _PRINTABLE_BYTES} | {
        byte: chr(256 + i) for i, byte in enumerate(unprintable)
    }


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer file or rank file as tokenizer JSON.

    Rank files do not specify a pre-tokenizer, so the standard byte-level pattern is used.
    """
    text = Path(path).read_text(encoding="utf-8")
    if Path(path).suffix != RANK_FILE_SUFFIX:
        return text
    entries = filter(None, map(str.split, text.splitlines()))
    return ranks_to_tokenizer_json(
        {base64.b64decode(token): int(rank) for token, rank in entries}
    )


def ranks_to_tokenizer_json(ranks: dict[bytes, int]) -> str:
    byte_encoder = bytes_to_unicode()
    encoded = {
        token: token.decode("latin-1").translate(byte_encoder) for token in ranks
    }
    splits = (_find_final_merge(token, ranks) for token in sorted(ranks, key=ranks.get))
    merges = [tuple(map(encoded.get, parts)) for parts in splits if len(parts) == 2]
    # A word already in the vocabulary is encoded as a single token, even if no merge sequence produces it.
    tokenizer = Tokenizer(
        models.BPE(
            {encoded[token]: rank for token, rank in ranks.items()},
            merges,
            ignore_merges=True,
        )
    )
    tokenizer.pre_tokenizer, tokenizer.decoder = (
        pre_tokenizers.ByteLevel(add_prefix_space=False),
        decoders.ByteLevel(),
    )
    return tokenizer.to_str()


def _find_final_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Return the pair whose merge produces ``token``, or more than two parts if merges cannot produce it."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        if not (
            candidates := [
                (ranks[a + b], i)
                for i, (a, b) in enumerate(pairwise(parts))
                if a + b in ranks
            ]
        ):
            break
        index = min(candidates)[1]
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts
