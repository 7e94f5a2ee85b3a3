"""Chat template rendering: one training example per conversation participant, with that speaker as the assistant."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdock.llm.texts import lengths_to_bounds, bounds_to_segment_ids
from snapdock.llm.tokens import broadcast_encoder

_SYSTEM_ROLE = "system"


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``opening``, role, newline, text, ``closing``, newline. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    named_user: str = "user name=%s"

    def defuse(self, text: Column) -> Column:
        """Escape template markers in ``text`` by inserting a space, so that participants cannot inject turns."""
        for marker in (self.opening, self.closing):
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[:1]} {marker[1:]}"))
        return text


def render_per_speaker(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_turns: int | None = None,
) -> DataFrame:
    """Render ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) once with each participant as the assistant.

    Every ``role`` except ``system`` is a participant. The other participants appear as named users, and system turns
    are unchanged. Returns ``conv_id``, ``part``, ``speaker``, ``n_turns``, ``text`` and ``mask``. The mask lists the
    spans to train on (the speaker's texts and closing markers) as zero-based, end-exclusive character offsets.

    By default, a conversation is rendered in full as ``part`` 0 regardless of its length or turn numbering, so it must
    fit in one row. With ``max_turns``, it is split into parts of at most that many participant turns, each of which
    repeats the preceding system turns.

    Rows are deduplicated and ordered by ``turn``, nulls last, with ties broken by role and text. A null text is treated
    as empty, a null role as the participant ``unknown``, and rows with a null ``conv_id`` as one conversation.
    System-only conversations and empty input produce no rows. Other columns are ignored.
    """
    assistant_header = f"{template.opening}assistant\n"

    def render_message(turn: Column) -> Column:
        header = F.when(turn.role == F.col("speaker"), assistant_header).otherwise(
            turn.header
        )
        return F.concat(header, turn.body, F.lit("\n"))

    def build_mask_span(turn: Column, index: Column) -> Column:
        end = (
            turn.end
            - 1
            + (index + 1).cast("long") * (len(assistant_header) - F.length(turn.header))
        )
        return F.struct((end - F.length(turn.body)).alias("start"), end.alias("end"))

    speakers = F.array_remove(F.array_distinct("turns.role"), _SYSTEM_ROLE)
    per_speaker = _collect_dialogues(turns, template, max_turns).withColumn(
        "speaker", F.explode(speakers)
    )
    columns = {
        "n_turns": F.size("turns"),
        "text": F.array_join(F.transform("turns", render_message), ""),
        "mask": F.transform(
            F.filter("turns", lambda turn: turn.role == F.col("speaker")),
            build_mask_span,
        ),
    }
    return per_speaker.withColumns(columns).select(
        "conv_id", "part", "speaker", *columns
    )


def with_token_masks(
    rendered: DataFrame, tokenizer_file: str, end_id: int
) -> DataFrame:
    """Add ``input_ids`` and ``loss_mask`` (true for the speaker's tokens) to the output of ``render_per_speaker``.

    Spans are encoded separately, so no token crosses a span boundary. ``end_id`` is appended and masked from the loss.
    """
    get_encoder = broadcast_encoder(rendered.sparkSession, tokenizer_file, end_id)

    def encode(texts: pa.Array, masks: pa.Array) -> pa.Array:
        split_points = (
            [0, *(pos for span in mask for pos in span.values()), None]
            for mask in masks.to_pylist()
        )
        rows = [
            [text[a:b] for a, b in itertools.pairwise(points)]
            for text, points in zip(texts.to_pylist(), split_points)
        ]
        ids, bounds = get_encoder().encode(
            pa.array(itertools.chain(*rows), pa.string())
        )
        row_bounds = lengths_to_bounds(np.array([len(segments) for segments in rows]))
        is_target = (
            np.arange(row_bounds[-1]) - row_bounds[bounds_to_segment_ids(row_bounds)]
        ) % 2 == 1
        # The encoder appends an end id to every segment; keep only the last one in each row.
        keep_mask = np.ones(len(ids), bool)
        keep_mask[np.delete(bounds[1:], row_bounds[1:] - 1) - 1] = False
        offsets = lengths_to_bounds(keep_mask)[bounds[row_bounds]].astype(np.int32)
        columns = {
            "input_ids": ids.view(np.int32),
            "loss_mask": is_target[bounds_to_segment_ids(bounds)],
        }
        list_arrays = {
            name: pa.ListArray.from_arrays(offsets, values[keep_mask])
            for name, values in columns.items()
        }
        return pa.record_batch(list_arrays).to_struct_array()

    encode_udf = F.arrow_udf(
        encode, "struct<input_ids: array<int>, loss_mask: array<boolean>>"
    ).asNondeterministic()
    encoded = rendered.withColumn("input_ids", encode_udf("text", "mask"))
    return encoded.withColumns(
        {name: F.col("input_ids")[name] for name in ("input_ids", "loss_mask")}
    )


def _collect_dialogues(
    turns: DataFrame, template: ChatTemplate, max_turns: int | None
) -> DataFrame:
    """Collect the deduplicated, ordered ``turns`` for each ``conv_id`` and ``part``, shuffling the texts only once.

    Each turn has a ``header``, a ``body`` and an ``end`` offset, computed before any assistant header is substituted.
    """
    filled = turns.selectExpr(
        "conv_id",
        "turn",
        "coalesce(role, 'unknown') AS role",
        "coalesce(text, '') AS text",
    )
    rows = filled.repartition("conv_id").distinct()
    sort_keys = [F.col("turn").asc_nulls_last(), "role", "text"]
    is_system = F.col("role") == _SYSTEM_ROLE
    if max_turns is None:
        rows = rows.withColumn("part", F.lit(0).cast("long"))
    else:
        conv_window = Window.partitionBy("conv_id")
        turn_counts = (
            F.count_if(~is_system).over(window)
            for window in (conv_window.orderBy(*sort_keys), conv_window)
        )
        current_part, last_part = (
            F.floor(F.greatest(n - 1, F.lit(0)) / max_turns) for n in turn_counts
        )
        rows = rows.withColumn(
            "part",
            F.sequence(
                current_part, F.when(is_system, last_part).otherwise(current_part)
            ),
        )
        rows = rows.withColumn("part", F.explode("part"))

    user_role = F.format_string(
        template.named_user,
        F.regexp_replace(template.defuse(F.col("role")), r"\s", "_"),
    )
    header = F.concat(
        F.lit(template.opening),
        F.when(is_system, _SYSTEM_ROLE).otherwise(user_role),
        F.lit("\n"),
    )
    body = F.concat(template.defuse(F.col("text")), F.lit(template.closing))
    messages = rows.withColumns({"header": header, "body": body})
    end = F.sum(F.length("header") + F.length("body") + 1).over(
        Window.partitionBy("conv_id", "part").orderBy(*sort_keys)
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("end", "role", "header", "body"))
    )
    return (
        messages.withColumn("end", end)
        .groupBy("conv_id", "part")
        .agg(sorted_turns.alias("turns"))
    )
