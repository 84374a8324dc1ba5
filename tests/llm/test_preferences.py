"""Tests for preference pair formatting against a pure Python reference. All chat turns are synthetic."""

from __future__ import annotations

import random
from itertools import groupby, takewhile

from tokenizers import Tokenizer

from tests.llm.samples import generate_text, with_conflicting_columns
from tests.samples import make_dataframe
from tilth.llm.preferences import (
    SIDES,
    ChatTemplate,
    format_preferences,
    tokenize_preferences,
)
from tilth.llm.tokens import get_tokenizer_path
from tilth.schema import BIGINT, STRING, struct

TURN_SCHEMA = struct(pair_id=BIGINT, side=STRING, turn=BIGINT, role=STRING, text=STRING)
TEMPLATE = ChatTemplate("<", ">", ";")
BYTE_BPE = get_tokenizer_path("byte_bpe_50k.json")


def make_turn_rows(pairs: list[tuple[list, list]]) -> list[tuple]:
    return [
        (pair_id, side, turn_index, *turn)
        for pair_id, pair in enumerate(pairs)
        for side, turns in zip(SIDES, pair)
        for turn_index, turn in enumerate(turns)
    ]


def render(turns: list[tuple]) -> str:
    return "".join(f"<{role}>{text};" for role, text in turns)


def test_random_pairs_split_into_parts_match_python_reference(spark):
    rng = random.Random(1)

    def generate_turns() -> list[tuple]:
        roles = rng.choices(["user", "assistant"], k=rng.randrange(5))
        return [
            (role, rng.choice(["yes", "\U0001f331 <assistant>no;"])) for role in roles
        ]

    pairs = [
        (prompt + generate_turns(), prompt + generate_turns())
        for prompt in (generate_turns() for _ in range(200))
    ]
    rows = make_turn_rows(pairs)
    rng.shuffle(rows)
    result = sorted(
        format_preferences(
            make_dataframe(spark, rows, TURN_SCHEMA), TEMPLATE, turns_per_part=3
        ).collect()
    )
    parts_by_pair = {
        pair_id: list(parts)
        for pair_id, parts in groupby(result, lambda row: row.pair_id)
    }
    assert parts_by_pair.keys() == {row[0] for row in rows}
    for pair_id, parts in parts_by_pair.items():
        chosen, rejected = pairs[pair_id]
        prefix_length = len(
            list(
                takewhile(
                    lambda turn_pair: turn_pair[0] == turn_pair[1],
                    zip(chosen, rejected),
                )
            )
        )
        assert sum(part.prompt_turns for part in parts) == prefix_length
        assert "".join(part.prompt for part in parts) == render(chosen[:prefix_length])
        assert {part.differs for part in parts} == {chosen != rejected}
        for side, turns in zip(
            SIDES, (chosen[prefix_length:], rejected[prefix_length:])
        ):
            assert "".join(part[side] for part in parts) == render(turns)
            target_texts = [
                part[side][start:end]
                for part in parts
                for start, end in part[f"{side}_spans"]
            ]
            assert target_texts == [
                f"{text};" for role, text in turns if role == "assistant"
            ]


def test_loss_masks_cover_exactly_the_assistant_responses(spark):
    prompt = [("user", "Hi"), ("assistant", "Hello"), ("user", "Grüße?")]
    chosen = [
        ("assistant", "Gern \U0001f331"),
        ("user", "more"),
        ("assistant", generate_text(1, 20_000)),
    ]
    turns_df = make_dataframe(
        spark, make_turn_rows([(prompt + chosen, prompt)]), TURN_SCHEMA
    )
    (pair,) = tokenize_preferences(format_preferences(turns_df), BYTE_BPE).collect()
    decode = Tokenizer.from_file(BYTE_BPE).decode
    assert pair.prompt.startswith(
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello"
    )
    assert (decode(pair.prompt_ids), decode(pair.chosen_ids)) == (
        pair.prompt,
        pair.chosen,
    )
    target_ids = [
        token_id
        for token_id, is_target in zip(pair.chosen_ids, pair.chosen_mask, strict=True)
        if is_target
    ]
    assert (
        decode(target_ids)
        == f"Gern \U0001f331<|im_end|>\n{generate_text(1, 20_000)}<|im_end|>\n"
    )
    assert pair.rejected_ids == pair.rejected_mask == []


def test_edge_case_turns(spark):
    rows = [
        (1, "chosen", 0, None, None),
        (1, "rejected", 0, "", ""),
        (1, "chosen", 5, "assistant", "a"),
        (1, "chosen", 5, "assistant", "b"),
        (1, "chosen", 5, "assistant", "b"),
        (1, "chosen", None, "user", "nowhere"),
        (1, None, 1, "user", "nobody's"),
        (None, "chosen", 0, "user", "no pair"),
        (2, "rejected", -1, "user", "alone"),
    ]
    assert sorted(
        format_preferences(
            with_conflicting_columns(make_dataframe(spark, rows, TURN_SCHEMA)), TEMPLATE
        ).collect()
    ) == [
        (1, 0, True, 1, "<>;", "<assistant>b;", "", [(11, 13)], []),
        (2, -1, True, 0, "", "", "<user>alone;", [], []),
    ]


def test_deduplicates_turn_with_many_versions(spark):
    rows = [
        (1, side, 0, "user", f"{version:04d}")
        for side in SIDES
        for version in range(3000)
    ]
    rows += [(1, "chosen", 1, "assistant", "yes"), (2, "chosen", 0, "user", "other")]
    assert sorted(
        format_preferences(
            with_conflicting_columns(make_dataframe(spark, rows, TURN_SCHEMA)), TEMPLATE
        ).collect()
    ) == [
        (1, 0, True, 1, "<user>2999;", "<assistant>yes;", "", [(11, 15)], []),
        (2, 0, True, 0, "", "<user>other;", "", [], []),
    ]


def test_empty_table(spark):
    assert (
        tokenize_preferences(
            format_preferences(make_dataframe(spark, [], TURN_SCHEMA)), BYTE_BPE
        ).collect()
        == []
    )
