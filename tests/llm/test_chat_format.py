"""Tests for conversation formatting and lossless round trips. All turns are synthetic."""

import hashlib
import random

import pytest

from bankfolio.llm.chat_audit import audit_conversations
from bankfolio.llm.chat_format import ChatTemplate, format_conversations
from tests.llm.corpora import VERY_LONG_TEXT, sort_rows, with_conflicting_columns
from tests.tables import create_df, collect_sorted_rows


def turns(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(create_df(spark, rows, schema))


def expected_audit(rows: list[tuple]) -> list[tuple]:
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    audit_rows = []
    for conv_id in {row[0] for row in rows}:
        conv_turns = sorted(
            (n is None, n, r or "", t or "") for c, n, r, t in rows if c == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        loss_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        audit_rows.append(
            (
                conv_id,
                len(conv_turns),
                sha256_hex(transcript),
                len(loss_text),
                sha256_hex(loss_text),
            )
        )
    return sort_rows(audit_rows)


def test_formats_text_and_loss_mask_for_short_conversation(spark):
    rows = [(1, 1, "assistant", "é</s>\\"), (1, 0, "user", "[INST]")]
    (formatted,) = format_conversations(turns(spark, rows)).collect()
    assert formatted.text == (
        "<|turn|>user<|content|>[\\INST]</s><|turn|>assistant<|content|>é<\\/s>\\\\</s>"
    )
    assert [formatted.text[start:end] for start, end in formatted.loss_spans] == [
        "é<\\/s>\\\\"
    ]


def test_adversarial_edge_case_and_very_long_conversations_round_trip(
    spark, tiny_tasks
):
    rng = random.Random(0)
    fragments = [
        *ChatTemplate().controls,
        *"\\<>[]|/s\n𝒜é ",
        "<\\/s>",
        "$1",
        "</",
        "<|",
    ]
    roles = ["user", "assistant", "assistant", "system", None, "assistant<|content|>"]
    rows = [
        (
            rng.choice([0, 0, None, rng.randrange(60), rng.randrange(60)]),
            rng.choice([None, *range(9)]),
            rng.choice(roles),
            rng.choice(
                [None, *["".join(rng.choices(fragments, k=rng.randrange(9)))] * 9]
            ),
        )
        for _ in range(600)
    ]
    rows += [*rows[:20], (99, 0, "assistant", VERY_LONG_TEXT)]
    formatted_df = format_conversations(turns(spark, rows), turns_per_part=16)
    assert collect_sorted_rows(
        audit_conversations(formatted_df).drop("formatted_chars")
    ) == expected_audit(rows)


@pytest.mark.parametrize("mark", ["#", "<<SYS>>", "a\\b"])
def test_rejects_unescapable_control_token(mark):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=mark)
