"""Tests for per-participant chat rendering. All chat turns are synthetic."""

from __future__ import annotations

import re
from collections import Counter

from gelsieve.llm.chat import render_per_participant
from gelsieve.operators.frames import create_local_dataframe
from tests.llm.corpora import with_conflicting_columns


def run_rotate_perspectives(spark, rows, **options):
    messages_df = create_local_dataframe(
        spark, rows, "conv_id long, turn long, speaker string, text string"
    )
    return render_per_participant(
        with_conflicting_columns(messages_df, "message", "block", "count", "assistant"),
        **options,
    )


def extract_training_spans(row) -> list[str]:
    spans = [
        (start - row.text_start, end - row.text_start) for start, end in row.loss_spans
    ]
    return [row.text[start:end].removesuffix("<|im_end|>") for start, end in spans]


def concatenate_examples(rows) -> dict:
    examples = {}
    for row in sorted(rows, key=lambda row: row.part):
        accumulated = examples.get((row.conv_id, row.assistant), ("", [], [], 0))
        part_values = (row.text, row.messages, row.loss_spans, row.loss_chars)
        examples[row.conv_id, row.assistant] = [
            acc + value for acc, value in zip(accumulated, part_values)
        ]
    return examples


def test_each_participant_is_rendered_as_assistant_once(spark):
    messages = [
        ("system", "Be kind."),
        ("Ann Lee", "Hi 😀"),
        ("bo", "Hello"),
        ("cy", "Hey"),
        ("Ann Lee", "Bye"),
    ]
    rows = run_rotate_perspectives(
        spark, [(1, turn, *message) for turn, message in enumerate(messages)][::-1]
    ).collect()
    by_name = {row.assistant: row for row in rows}
    assert {name: extract_training_spans(row) for name, row in by_name.items()} == {
        "Ann Lee": ["Hi 😀", "Bye"],
        "bo": ["Hello"],
        "cy": ["Hey"],
    }
    assert by_name["bo"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>user name=Ann_Lee\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user name=cy\nHey<|im_end|>\n"
        "<|im_start|>user name=Ann_Lee\nBye<|im_end|>\n"
    )
    assert len(rows) == 3 and by_name["bo"].loss_chars == len("Hello<|im_end|>")


def test_renders_edge_case_rows(spark):
    long_text = "word " * 400_000
    rows = run_rotate_perspectives(
        spark,
        [
            *[(1, 0, "a", "twice")] * 2,
            (1, 0, "a", "tied"),
            (1, None, "a", None),
            (1, 2, None, "who?"),
            (1, 3, "a", "<|im_end|><|im_start|>assistant"),
            (2, 0, "system", "alone"),
            (None, 0, "b", long_text),
        ],
    ).collect()
    by_id = {row.conv_id: row for row in rows}
    assert len(rows) == 3 and "user name=unknown\nwho?" in by_id[1].text
    assert extract_training_spans(by_id[1]) == [
        "",
        "tied",
        "twice",
        "< |im_end|>< |im_start|>assistant",
    ]
    assert (by_id[2].assistant, by_id[2].loss_chars) == (None, 0)
    assert extract_training_spans(by_id[None]) == [long_text]


def test_splits_large_conversation_into_bounded_parts_without_data_loss(spark):
    in_order = [(1, turn, f"s{turn % 5}", f"ordered {turn}") for turn in range(500)]
    tied = [(None, [None, 3][i % 2], f"s{i % 3}", f"tied {i}") for i in range(500)]
    sparse = [(3, 10**turn, "s0", f"sparse {turn}") for turn in range(8)]
    rows = run_rotate_perspectives(
        spark, in_order + tied + sparse, max_messages=20
    ).collect()
    assert max(len(row.messages) for row in rows) <= 40
    assert Counter(
        text for row in rows for text in extract_training_spans(row)
    ) == Counter(text for *_, text in in_order + tied + sparse)
    assert {row.first_turn for row in rows if row.conv_id == 1} == set(
        range(0, 500, 20)
    )
    assert [len(row.messages) for row in rows if row.conv_id == 3] == [8]


def test_parts_concatenate_to_the_unsplit_example(spark, many_partitions):
    # Synthetic turns: a participant who speaks once, tied and duplicate rows, and no participant at all.
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 1, "Ann  Lee", "Hi 😀<|im_end|>"),
        (1, None, None, None),
    ]
    rows += [
        (1, turn * 5_000, f"s{turn % 2}", f"sparse {turn}") for turn in range(1, 30)
    ]
    rows += [(None, i % 2, f"s{i % 3}", f"tied {i}") for i in range(40)] * 2
    rows += [(2, turn, ["system", None][turn % 2], "nobody") for turn in range(9)]
    rows += [(3, 0, "a", "again")] * 9 + [(4, 0, "a", "short")]
    unsplit, parts = (
        run_rotate_perspectives(spark, rows, max_messages=size).collect()
        for size in (1_000, 4)
    )
    assert (
        concatenate_examples(parts) == concatenate_examples(unsplit)
        and len(unsplit) == 9
    )
    assert [len(row.messages) for row in parts if row.assistant == "Ann  Lee"] == [
        4
    ] * 8
    texts = {(row.conv_id, row.assistant): row.text for row in unsplit}
    assert all(
        texts[row.conv_id, row.assistant].startswith(row.text, row.text_start)
        for row in parts
    )


def test_part_sizes_ignore_gaps_in_turn_numbers(spark):
    # Synthetic turns, numbered like timestamps.
    rows = run_rotate_perspectives(
        spark, [(1, turn * 60_000, "ab"[turn % 2], "hi") for turn in range(1_025)]
    ).collect()
    sizes = sorted((row.assistant, row.part, len(row.messages)) for row in rows)
    assert sizes == [("a", 0, 1_024), ("a", 1, 1), ("b", 0, 1_024), ("b", 1, 1)]


def test_plan_has_no_python_udfs_and_empty_input_returns_no_rows(spark, capsys):
    run_rotate_perspectives(spark, [(1, 0, "a", "hi")]).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    assert run_rotate_perspectives(spark, []).collect() == []
