from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from gelsieve.llm.quality import fit_quality_model, score_quality
from gelsieve.operators.frames import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)

# Junk texts are synthetic: clean texts corrupted with symbols, exclamation marks and menu separators.
CLEAN_TEXTS = [generate_text(seed, 150) for seed in range(60)]
JUNK_TEXTS = [
    separator.join(split_words(generate_text(100 + seed, 150)))
    for seed, separator in enumerate(["### ", "!! ", " | "] * 4)
]


def trusted(spark, doc_ids):
    return create_local_dataframe(spark, zip(doc_ids), "doc_id long")


def reference_statistics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    shingles = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    shingle_counts = Counter(shingles)
    repeated_positions = {
        start + offset
        for start, shingle in enumerate(shingles)
        if shingle_counts[shingle] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def ngrams(text: str) -> list[tuple]:
    tokens = re.findall(r"[a-zA-Z0-9]+|[^a-zA-Z0-9\s]+", text)
    return [*zip(tokens), *zip(tokens, tokens[1:])]


def test_statistics_match_reference_on_edge_cases(spark):
    boundary_text = f"a b c d e {generate_text(1, 40)} a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        *JUNK_TEXTS,
        "x " * 12,
        "a b c d e",
        "a b c d e",
        boundary_text,
        boundary_text[2:],
        generate_text(2, 400_000),
    ]
    docs = documents(
        spark,
        [
            (None if index % 4 == 0 else index % 7, text)
            for index, text in enumerate(texts)
        ],
    )
    docs = with_conflicting_columns(docs, "KEPT", "trusted", "n_words")
    rows = score_quality(docs, fit_quality_model(docs, trusted(spark, []))).collect()
    assert Counter(row.text for row in rows) == Counter(texts)
    for row in rows:
        actual = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
            row.base_failed,
        )
        assert actual == reference_statistics(row.text)
        assert (row.log_ratio, row.kept, row.trusted) == (
            0,
            not row.base_failed,
            "other",
        )


def test_scores_match_mean_log_ratio_and_reject_unlabelled_junk(spark):
    texts = CLEAN_TEXTS + JUNK_TEXTS
    docs = documents(spark, list(enumerate(texts)))
    model = fit_quality_model(
        docs, trusted(spark, [*range(30), 3, None, 999]), bucket_bits=22
    )
    rows = score_quality(docs, model).orderBy("doc_id").collect()
    assert [row.kept for row in rows] == [True] * len(CLEAN_TEXTS) + [False] * len(
        JUNK_TEXTS
    )

    target_counts, raw_counts = (
        Counter(ngram for text in corpus for ngram in ngrams(text))
        for corpus in (texts[:30], texts)
    )
    scale = target_counts.total() / raw_counts.total()
    for row in rows:
        log_ratios = [
            math.log((target_counts[ngram] + 1) / (raw_counts[ngram] * scale + 1))
            for ngram in ngrams(row.text)
        ]
        assert row.log_ratio == pytest.approx(
            sum(log_ratios) / len(log_ratios), abs=0.02
        )


def test_model_is_independent_of_partitioning(spark):
    rows = list(enumerate(CLEAN_TEXTS + JUNK_TEXTS))
    trusted_df = trusted(spark, range(30))
    model_a, model_b = (
        fit_quality_model(
            documents(spark, rows, n_partitions), trusted_df, max_trusted=20
        )
        for n_partitions in (1, 5)
    )
    assert model_a.log_ratios.any() and (model_a.log_ratios == model_b.log_ratios).all()


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        score_quality(
            empty_df, fit_quality_model(empty_df, trusted(spark, [1]))
        ).collect()
        == []
    )
