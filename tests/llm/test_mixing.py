from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from gelsieve.llm.mixing import (
    mix_sources,
    repeat_and_shuffle,
    weights_by_name,
    round_robin_weights,
)
from gelsieve.operators.frames import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def test_pareto_sampling_selects_prefix_closest_to_target(spark):
    rng = random.Random(0)
    sources = ["hot"] * 3000 + ["cold"] * 700 + [None] * 50
    rows = [
        (doc_id, source, rng.randint(0, 99), rng.choice([1.0, 4.0]))
        for doc_id, source in enumerate(sources)
    ]
    docs = create_local_dataframe(
        spark, rows, "doc_id long, source string, words long, liking double"
    )
    weight = weights_by_name({"hot": 1, "cold": 1})
    mixed_df = mix_sources(
        docs, weight, share=0.5, size=F.col("words"), preference=F.col("liking")
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id", "size"), 12) + 0.5
    ) / 2**52
    mixed_rows = mixed_df.withColumn("uniform", uniform).collect()

    def odds(probability: float) -> float:
        return probability / (1 - probability)

    target = sum(row.words for row in mixed_rows) / 4
    for source in ("hot", "cold"):
        source_rows = [row for row in mixed_rows if row.source == source and row.words]
        full_copies, remainder = divmod(target, sum(row.words for row in source_rows))
        rate = remainder / sum(row.words * row.liking for row in source_rows)
        source_rows.sort(key=lambda row: odds(row.uniform) / odds(rate * row.liking))
        errors = [
            abs(n_words - remainder)
            for n_words in accumulate((row.words for row in source_rows), initial=0)
        ]
        cutoff = errors.index(min(errors))
        assert [row.copies for row in source_rows] == [full_copies + 1] * cutoff + [
            full_copies
        ] * (len(source_rows) - cutoff)
        assert source_rows[0].target == pytest.approx(target)
        for preference in (1, 4):
            extra_copies = [
                row.copies - full_copies
                for row in source_rows
                if row.liking == preference
            ]
            assert sum(extra_copies) / len(extra_copies) == pytest.approx(
                rate * preference, abs=0.06
            )
    assert {(row.target, row.taken) for row in mixed_rows if row.source is None} == {
        (0, 0)
    }


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # In code point order the weights are B 5, a 2, é 1 and null 5. Source a only reaches its cap after B's excess is redistributed.
    sizes = {"B": 10, "a": 60, "é": 530, None: 400}
    rows = [(source, "word") for source, size in sizes.items() for _ in range(size)]
    docs = create_local_dataframe(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id long, source string, text string",
    )
    mixed_df = mix_sources(docs, round_robin_weights(5, 2, 1))
    mixed_rows = mixed_df.collect()
    targets = {"B": 30, "a": 180, "é": 790 / 6, None: 790 * 5 / 6}
    assert {row.source: row.target for row in mixed_rows} == pytest.approx(targets)
    assert max(row.copies for row in mixed_rows) == 3
    repeated_rows = repeat_and_shuffle(mixed_df).collect()
    assert Counter(row.source for row in repeated_rows) == {
        source: round(size) for source, size in targets.items()
    }
    assert sorted(
        mix_sources(docs.repartition(5), round_robin_weights(5, 2, 1)).collect()
    ) == sorted(mixed_rows)


def test_preserves_edge_case_rows_and_handles_empty_input(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 200_000), "twice", "twice"]
    rows = [
        *((None if index % 2 else 1, "s", text) for index, text in enumerate(texts)),
        (2, "", None),
        (3, None, "x"),
    ]
    docs = create_local_dataframe(
        spark, rows, "doc_id long, source string, text string"
    )
    mixed_rows = mix_sources(
        with_conflicting_columns(docs, "key", "plan", "SIZE", "target", "_hash"),
        round_robin_weights(1),
    ).collect()
    assert Counter((row.doc_id, row.source, row.text) for row in mixed_rows) == Counter(
        rows
    )
    for row in mixed_rows:
        assert (
            row.size == len(split_words(row.text))
            and row.taken == row.copies * row.size <= 3 * row.size
        )
        assert row.key == row.plan == row["_hash"] == "other"
    assert mix_sources(docs.limit(0), round_robin_weights(1)).collect() == []
