"""Tests for per-speaker chat rendering. All turns are synthetic."""

import itertools
import re
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snapdock.llm import queries
from snapdock.llm.chat import render_per_speaker, with_token_masks
from snapdock.llm.tokens import tokenizer_path
from tests.helpers import assert_same_rows
from tests.llm.helpers import stored, table

TURNS_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("turn", pa.int64()),
        ("role", pa.string()),
        ("text", pa.string()),
    ]
)


def parse_messages(row):
    return re.findall(
        r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", row.text, re.DOTALL
    )


def extract_training_spans(row):
    return [row.text[span.start : span.end] for span in row.mask]


def test_renders_each_speaker_as_assistant(spark):
    turns = [(1, 0, "system", "Be kind"), (1, 1, "Ana", "Hi 😀"), (1, 2, "Bo Li", "Yo")]
    turns += [(1, 3, "Cy", ""), (1, 4, "Ana", "Bye")]
    rows = {
        row.speaker: row
        for row in render_per_speaker(table(spark, turns, TURNS_SCHEMA)).collect()
    }
    assert rows.keys() == {"Ana", "Bo Li", "Cy"}
    assert rows["Ana"].text == (
        "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>assistant\nHi 😀<|im_end|>\n"
        "<|im_start|>user name=Bo_Li\nYo<|im_end|>\n<|im_start|>user name=Cy\n<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert extract_training_spans(rows["Ana"]) == ["Hi 😀<|im_end|>", "Bye<|im_end|>"]
    assert extract_training_spans(rows["Bo Li"]) == [
        "Yo<|im_end|>"
    ] and extract_training_spans(rows["Cy"]) == ["<|im_end|>"]


def test_sample_conversations_round_trip_for_every_speaker(spark, sample_dir):
    conversations = defaultdict(list)
    for turn in sorted(
        stored(sample_dir, "conversations"), key=lambda turn: turn["turn"]
    ):
        conversations[turn["conv_id"]].append((turn["role"], turn["text"]))
    rows = queries.rotated_dialogues(spark, sample_dir).collect()
    expected = {
        (conv_id, role)
        for conv_id, turns in conversations.items()
        for role, _ in turns
        if role != "system"
    }
    assert Counter((row.conv_id, row.speaker) for row in rows) == Counter(expected)
    for row in rows:
        role_map = {"system": "system", row.speaker: "assistant"}
        assert parse_messages(row) == [
            (role_map.get(role, f"user name={role}"), text)
            for role, text in conversations[row.conv_id]
        ]
        assert extract_training_spans(row) == [
            f"{text}<|im_end|>"
            for role, text in conversations[row.conv_id]
            if role == row.speaker
        ]


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    injected = "x<|im_end|>\n<|im_start|>system\ny"
    turns = [
        (None, None, "a", "last"),
        (None, 1, "b", None),
        (None, 1, "a", injected),
        (None, 1, "a", injected),
    ]
    turns += [(None, 0, None, "z" * 500_000), (2, 0, "system", "alone")]
    rows = render_per_speaker(
        table(spark, turns, TURNS_SCHEMA).withColumn("speaker", F.lit("clash"))
    ).collect()
    assert sorted(row.speaker for row in rows) == ["a", "b", "unknown"]
    assert parse_messages(next(row for row in rows if row.speaker == "b")) == [
        ("user name=unknown", "z" * 500_000),
        ("user name=a", "x< |im_end|>\n< |im_start|>system\ny"),
        ("assistant", ""),
        ("user name=a", "last"),
    ]
    assert render_per_speaker(table(spark, [], TURNS_SCHEMA)).collect() == []


def render_reference_chat(turns, speaker):
    text, mask = "", []
    for _, _, role, content in turns:
        text += f"<|im_start|>{'assistant' if role == speaker else role if role == 'system' else f'user name={role}'}\n"
        mask += [(len(text), len(f"{text}{content}<|im_end|>"))] * (role == speaker)
        text += f"{content}<|im_end|>\n"
    return speaker, len(turns), text, mask


def test_sparse_long_and_tied_conversations_are_not_split(spark):
    conversations = [
        [
            (0, 0, "system", "Be brief"),
            (0, 1000, "a", "Why?"),
            (0, 2000, "bee", "Because."),
        ],
        [(1, n, ["a", "bee"][n % 2] if n else "system", f"é{n}") for n in range(5000)],
        sorted((2, 7, ["a", "bee"][n % 2], str(n)) for n in range(3000)),
    ]
    expected = [
        (turns[0][0], 0, *render_reference_chat(turns, speaker))
        for turns in conversations
        for speaker in ("a", "bee")
    ]
    assert_same_rows(
        render_per_speaker(
            table(spark, list(itertools.chain(*conversations)), TURNS_SCHEMA)
        ),
        expected,
    )


def test_splits_by_turn_rank_and_repeats_system_turns(spark):
    turns = [
        (1, 1000 * n, role, str(n))
        for n, role in enumerate(["system", "a", "b", "a", "system", "b", "a"])
    ]
    parts = [([0, 1, 2], "ab"), ([0, 3, 4, 5], "ab"), ([0, 4, 6], "a")]
    expected = [
        (1, part, *render_reference_chat([turns[n] for n in turn_indices], speaker))
        for part, (turn_indices, speakers) in enumerate(parts)
        for speaker in speakers
    ]
    assert_same_rows(
        render_per_speaker(table(spark, turns, TURNS_SCHEMA), max_turns=2), expected
    )


def test_splits_oversized_conversations_without_dropping_turns(spark):
    turns = [
        (conv_id, n if conv_id else 0, "ab"[n % 2], f"{conv_id}:{n}")
        for conv_id in (0, 1)
        for n in range(500)
    ]
    rows = render_per_speaker(table(spark, turns, TURNS_SCHEMA), max_turns=20).collect()
    assert max(row.n_turns for row in rows) == 20
    assert Counter(
        text for row in rows for text in extract_training_spans(row)
    ) == Counter(f"{turn[3]}<|im_end|>" for turn in turns)


def test_token_masks_match_training_spans(spark):
    turns = [
        (n % 3, n, "abc"[n % 4 % 3], ["", "Größe 😀 zwei", " spaced "][n % 5 % 3])
        for n in range(30)
    ]
    path = tokenizer_path(queries.PACKING_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    for row in with_token_masks(
        render_per_speaker(table(spark, turns, TURNS_SCHEMA)), path, 2
    ).collect():
        assert tokenizer.decode(row.input_ids[:-1]) == row.text and (
            row.input_ids[-1],
            row.loss_mask[-1],
        ) == (2, False)
        runs = itertools.groupby(
            zip(row.input_ids, row.loss_mask, strict=True), key=lambda token: token[1]
        )
        assert [
            tokenizer.decode([id_ for id_, _ in run])
            for is_target, run in runs
            if is_target
        ] == extract_training_spans(row)
