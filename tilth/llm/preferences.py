"""Preference pairs for training: a shared prompt, and chosen and rejected completions with loss masks."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    inline,
    length,
    lit,
    size,
    sort_array,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from tilth.llm.joins import get_heavy_groups
from tilth.llm.tokens import load_encoder, read_tokenizer_definition
from tilth.schema import BOOLEAN, INT, struct
from tilth.storage.scratch import stage

SIDES = ("chosen", "rejected")

_TOKEN_SCHEMA = struct(
    prompt_ids=ArrayType(INT),
    chosen_ids=ArrayType(INT),
    chosen_mask=ArrayType(BOOLEAN),
    rejected_ids=ArrayType(INT),
    rejected_mask=ArrayType(BOOLEAN),
)
_ROWS_PER_BATCH = 128


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a turn: ``before_role``, role, ``after_role``, text and ``after_text``. Defaults to ChatML.

    Loss is computed on the text and ``after_text`` of turns whose role is in ``trained_roles``.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)


def format_preferences(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render each pair of conversations as a prompt and two completions.

    The prompt is the longest common prefix of the two sides, comparing turn number, role and text. The columns are
    ``pair_id``, ``part``, ``differs`` (false if the sides are identical, leaving only a prompt), ``prompt_turns``,
    ``prompt``, ``chosen``, ``rejected``, and each side's loss ``_spans``, as ``start`` and exclusive ``end`` code point
    offsets into the completion. Spans are computed from lengths, so template markers inside a text cannot shift them.

    A side that ends early or is missing has an empty completion. A null role or text is treated as empty. Rows without
    a pair id, turn number or known side are dropped. Turns are deduplicated by pair, side and turn number; on conflict,
    the maximum by role and then text is kept. Other columns are ignored.

    Texts are shuffled once, by pair id. To limit skew, the largest pairs are instead aggregated by turn across tasks.

    Args:
        turns: Rows with ``pair_id``, ``side`` ("chosen" or "rejected"), ``turn``, ``role`` and ``text``.
        template: The chat template used to render each turn.
        turns_per_part: How many turn numbers each output row covers, which bounds what one task collects. A longer
            pair is split across rows with increasing ``part``, whose prompts and completions continue the earlier ones.
    """
    valid_turns = turns.where(
        col("pair_id").isNotNull() & col("turn").isNotNull() & col("side").isin(*SIDES)
    )
    large_pairs = (
        valid_turns.groupBy("pair_id")
        .count()
        .where(col("count") > len(SIDES) * turns_per_part)
    )
    heavy_pairs = broadcast(
        stage(get_heavy_groups(large_pairs, "pair_id", "count"), "pairs")
    )
    first_mismatch = F.min(when(~col("agreed"), col("turn")))

    regular = _align_turns(
        valid_turns.join(heavy_pairs, "pair_id", "left_anti").repartition("pair_id")
    )
    regular = regular.withColumn(
        "fork", first_mismatch.over(Window.partitionBy("pair_id"))
    )
    skewed = _align_turns(valid_turns.join(heavy_pairs, "pair_id", "left_semi"))
    skewed = skewed.join(
        broadcast(skewed.groupBy("pair_id").agg(first_mismatch.alias("fork"))),
        "pair_id",
    )
    return _render_parts(regular, template, turns_per_part).unionByName(
        _render_parts(skewed, template, turns_per_part)
    )


def tokenize_preferences(pairs: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``prompt_ids`` and each side's ``_ids`` and loss ``_mask`` to the output of :func:`format_preferences`.

    The prompt is encoded once, so both sides share identical prompt ids. Completions are split at span boundaries
    before encoding, so no token crosses a boundary. ``tokenizer`` is the path of a ``tokenizers`` JSON file.
    """
    definition = read_tokenizer_definition(tokenizer)
    arrow_type = to_arrow_type(_TOKEN_SCHEMA)

    def tokenize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = load_encoder(definition)
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                rows = batch.slice(start, _ROWS_PER_BATCH).to_pylist()
                yield pa.array(
                    [_tokenize_pair(pair, encode) for pair in rows], arrow_type
                )

    texts = F.struct("prompt", *SIDES, *[f"{side}_spans" for side in SIDES])
    tokenized = arrow_udf(tokenize_batches, _TOKEN_SCHEMA)(texts)
    return pairs.drop(*_TOKEN_SCHEMA.names).select("*", inline(array(tokenized)))


def _align_turns(turns: DataFrame) -> DataFrame:
    """Pivot both sides' messages into one row per pair and turn. If they match (``agreed``), keep only ``chosen``."""
    message = F.struct(
        *[coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    )
    side_messages = [
        F.max(when(col("side") == side, message)).alias(side) for side in SIDES
    ]
    sides_match = col("chosen").eqNullSafe(col("rejected"))
    aligned = turns.groupBy("pair_id", "turn").agg(*side_messages)
    return aligned.withColumns(
        {"agreed": sides_match, "rejected": when(~sides_match, col("rejected"))}
    )


def _render_parts(
    aligned: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    """Render aligned turns as one row per pair and part. ``fork`` must hold the first turn where the sides differ."""
    in_prompt = col("fork").isNull() | (col("turn") < col("fork"))
    messages = {
        "prompt": when(in_prompt, col("chosen")),
        "chosen": when(~in_prompt, col("chosen")),
        "rejected": when(
            ~in_prompt, when(col("agreed"), col("chosen")).otherwise(col("rejected"))
        ),
    }
    aggs = [
        sort_array(collect_list(_render_turn(turn, template))).alias(name)
        for name, turn in messages.items()
    ]
    part = expr(f"(turn - pmod(turn, {turns_per_part})) div {turns_per_part}").alias(
        "part"
    )
    pairs = aligned.groupBy(
        "pair_id", part, col("fork").isNotNull().alias("differs")
    ).agg(*aggs)
    return pairs.select(
        "pair_id",
        "part",
        "differs",
        size("prompt").alias("prompt_turns"),
        *[array_join(col(name)["text"], "").alias(name) for name in messages],
        *[_loss_spans(col(side)).alias(f"{side}_spans") for side in SIDES],
    )


def _render_turn(message: Column, template: ChatTemplate) -> Column:
    """Return a struct of the turn number, rendered text and loss start offset, or null if the message is null."""
    header = concat(
        lit(template.before_role), message["role"], lit(template.after_role)
    )
    text = concat(header, message["text"], lit(template.after_text))
    loss_start = when(message["role"].isin(*template.trained_roles), length(header))
    return when(
        message.isNotNull(),
        F.struct("turn", text.alias("text"), loss_start.alias("loss_from")),
    )


def _loss_spans(rendered_turns: Column) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        end = acc["length"] + length(turn["text"])
        span = F.struct(
            (acc["length"] + turn["loss_from"]).alias("start"), end.alias("end")
        )
        spans = when(turn["loss_from"].isNull(), acc["spans"]).otherwise(
            concat(acc["spans"], array(span))
        )
        return F.struct(end.alias("length"), spans.alias("spans"))

    initial = F.struct(lit(0), array()).cast(
        "struct<length: long, spans: array<struct<start: long, end: long>>>"
    )
    return aggregate(rendered_turns, initial, add_turn)["spans"]


def _tokenize_pair(pair: dict, encode: Callable[[bytes], bytes]) -> dict:
    def tokenize(text: str) -> np.ndarray:
        return np.frombuffer(encode(text.encode()), dtype="<i4")

    row = {"prompt_ids": tokenize(pair["prompt"])}
    for side in SIDES:
        boundaries = [
            0,
            *(offset for span in pair[f"{side}_spans"] for offset in span.values()),
            len(pair[side]),
        ]
        segments = [
            tokenize(pair[side][start:end])
            for start, end in zip(boundaries, boundaries[1:])
        ]
        row[f"{side}_ids"] = np.concatenate(segments)
        row[f"{side}_mask"] = np.repeat(
            np.arange(len(segments)) % 2 == 1, [len(segment) for segment in segments]
        )
    return row
