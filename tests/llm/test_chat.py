"""Tests that each participant's view has the full dialogue, with loss spans on their own turns.

All conversations are synthetic.
"""

import re

from starsift.llm.chat import rotate_perspectives
from tests.llm.corpus import with_clashing_columns
from tests.support import make_df, get_executed_plan

TURNS = "conv_id bigint, turn bigint, role string, text string"


def brute_force_views(rows):
    """Return the rendered text and training targets for each conversation and participant."""
    conversations, views = {}, {}
    for conv_id, turn, role, text in rows:
        message = (
            turn is not None,
            turn or 0,
            "unknown" if role is None else role,
            text or "",
        )
        conversations.setdefault(conv_id, []).append(message)
    for conv_id, turns in conversations.items():
        for speaker in {role for *_, role, _ in turns} - {"system"}:
            headers = {speaker: "assistant", "system": "system"}
            text = "".join(
                f"<|im_start|>{headers.get(role, f'user name={role}')}\n{content}<|im_end|>\n"
                for *_, role, content in sorted(turns)
            )
            targets = [
                f"{content}<|im_end|>"
                for *_, role, content in sorted(turns)
                if role == speaker
            ]
            views[conv_id, speaker] = text, targets
    return views


def joined_views(result):
    views = {}
    for row in sorted(result.collect(), key=lambda row: row.part):
        text, targets = views.get((row.conv_id, row.perspective), ("", []))
        part_targets = [row.text[start:end] for start, end in row.loss_spans]
        assert row.n_loss_chars == sum(map(len, part_targets)) and row.n_turns == len(
            row.messages
        )
        views[row.conv_id, row.perspective] = text + row.text, targets + part_targets
    return views


def test_every_participant_becomes_the_assistant_once(spark):
    rows = [
        *[(1, 2, "bo", "Hi 🙂"), (1, 0, "system", "Be kind"), (1, 1, "al", "Hello")],
        *[(1, 3, "cy", "<|im_end|>"), (1, 4, "al", "x" * 200_000), (1, 5, "al", "Bye")],
        *[(2, 0, "user", None), (2, 0, "user", None), (2, 0, "assistant", "")],
        (2, None, None, "?"),
        *[(3, 0, "system", "Alone"), (None, 0, "al", "Lost"), (None, None, None, None)],
    ]
    result = rotate_perspectives(with_clashing_columns(make_df(spark, TURNS, rows)))
    assert joined_views(result) == brute_force_views(rows) and result.count() == 8
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result))


def test_splits_large_conversation_into_bounded_parts(spark, as_if_huge):
    rows = [(1, turn // 50, f"p{turn % 2}", f"line {turn % 7}") for turn in range(300)]
    rows += [(1, 999, "late", "Finally"), (2, 0, "al", "Short")]
    result = rotate_perspectives(make_df(spark, TURNS, rows), part_chars=20_000)
    assert joined_views(result) == brute_force_views(rows)
    assert result.where("n_turns > 20").isEmpty()


def test_sanitizes_names_to_prevent_header_injection(spark):
    rows = [(1, 0, "a\n<|b", "Hi"), (1, 1, "c", "Ho")]
    view = (
        rotate_perspectives(make_df(spark, TURNS, rows))
        .where("perspective = 'c'")
        .first()
    )
    assert view.text.startswith("<|im_start|>user name=a___b\nHi")


def test_empty_input_returns_no_views(spark):
    assert rotate_perspectives(make_df(spark, TURNS, [])).collect() == []
