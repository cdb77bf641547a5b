from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from gelsieve.llm import jaccard
from gelsieve.llm.components import connected_components
from gelsieve.llm.jaccard import drop_near_duplicates, jaccard_components
from gelsieve.llm.shingles import Similarity
from gelsieve.operators.frames import create_local_dataframe
from tests.comparing import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def find_component_roots(n_nodes: int, edges) -> list[int]:
    roots = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = (
            [low if root == high else root for root in roots] if low != high else roots
        )
    return roots


def reference_components(
    texts: list[str | None], similarity: Similarity
) -> list[tuple]:
    def build_shingles(words: list[str]) -> set:
        starts = range(max(len(words) - similarity.width + 1, 1)) if words else []
        return {tuple(words[start : start + similarity.width]) for start in starts}

    shingles = [build_shingles(split_words(ascii_lower(text))) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingles), 2)
        if a & b and 100 * len(a & b) >= similarity.percent * len(a | b)
    ]
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(find_component_roots(len(shingles), edges))
    ]


def edited(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_near_duplicate_corpus() -> list[str | None]:
    """Generate clusters, edit chains and sliding windows with similarities above and below the thresholds."""
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two words",
        "ONE",
        "one one one one one one",
    ]
    for seed, length in enumerate([12, 30, 60, 100, 150, 400]):
        texts += [
            edited(generate_text(seed, length), rng.randint(0, 2 + length // 40), rng)
            for _ in range(30)
        ]
    texts.append(generate_text(20, 120))
    for _ in range(40):
        texts.append(edited(texts[-1], 1, rng))
    source_words = generate_text(21, 600).split()
    texts += [
        " ".join(source_words[start : start + rng.randint(95, 105)])
        for start in range(0, 300, 4)
    ]
    texts += [
        f"{generate_text(22, 80)} {generate_text(100 + seed, seed)}"
        for seed in range(30)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity, group_bytes",
    [
        (Similarity(3, 90), 2**20),
        (Similarity(5, 80), 2**13),
        (Similarity(1, 65), 2**15),
    ],
)
def test_components_match_all_pairs_comparison(spark, similarity, group_bytes):
    texts = make_near_duplicate_corpus()
    components_df = jaccard_components(
        documents(spark, list(enumerate(texts))), similarity, group_bytes
    )
    assert collect_sorted_tuples(components_df) == reference_components(
        texts, similarity
    )


def test_large_near_duplicate_cluster_needs_few_cross_group_comparisons(
    spark, monkeypatch
):
    rng = random.Random(1)
    visit_counts = []
    original_visits = jaccard._visits

    def spy_visits(*args):
        visits_df = original_visits(*args)
        visit_counts.append(visits_df.count())
        return visits_df

    monkeypatch.setattr(jaccard, "_visits", spy_visits)
    texts = [edited(generate_text(0, 200), 1, rng) for _ in range(2_000)]
    components_df = jaccard_components(
        documents(spark, list(enumerate(texts))), group_bytes=2**16
    )
    assert collect_sorted_tuples(components_df.groupBy("component_id").count()) == [
        (0, 2_000)
    ]
    assert visit_counts[0] < len(texts) / 10


def test_incidental_shared_phrase_does_not_split_or_merge_families(spark, monkeypatch):
    families, original_members = [], jaccard._members

    def spy_members(*args):
        members_df = original_members(*args)
        families.extend(
            row.ids for row in members_df.groupBy("family").agg(sorted_ids).collect()
        )
        return members_df

    sorted_ids = F.array_sort(F.collect_list("row_key.doc_id")).alias("ids")
    monkeypatch.setattr(jaccard, "_members", spy_members)
    # Build 50 near-duplicate pairs. One text per pair ends in a rare phrase shared with four other pairs.
    texts = []
    for pair in range(50):
        texts += [
            generate_text(pair, 300),
            f"{generate_text(pair, 300)} "
            + " ".join(f"w{pair // 5}{suffix}" for suffix in "abcde"),
        ]
    # At this low threshold every shingle is used as a token, including the shared phrase.
    similarity = Similarity(5, 1)
    components_df = jaccard_components(
        documents(spark, list(enumerate(texts))), similarity
    )
    assert collect_sorted_tuples(components_df) == reference_components(
        texts, similarity
    )
    assert sorted(families) == [
        [first_id, first_id + 1] for first_id in range(0, 100, 2)
    ]


def test_deduplication_keeps_one_row_per_component_regardless_of_id_and_extra_columns(
    spark,
):
    long_text = generate_text(1, 150_000)
    text_a = generate_text(2, 50)
    text_b = generate_text(3, 50)
    truncated_text = long_text[: len(long_text) // 2]
    expected_rows = [
        (1, long_text),
        (2, text_a),
        (2, text_b),
        (None, "alone here"),
        (5, None),
        (5, None),
        (6, ""),
        (7, truncated_text),
    ]
    duplicate_rows = [
        (4, f"{long_text} end"),
        (2, text_a),
        (3, text_a.upper()),
        (None, text_b),
        (None, "alone here"),
    ]
    docs = with_conflicting_columns(
        documents(spark, duplicate_rows + expected_rows),
        "row_key",
        "one_stays",
        "node",
        "filter_slot",
        "_hash",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(
        (row.doc_id, row.text, row.row_key) for row in deduplicated_df.collect()
    ) == Counter((*row, "other") for row in expected_rows)


def test_handles_empty_input_and_blank_texts(spark):
    assert jaccard_components(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []
    assert collect_sorted_tuples(
        jaccard_components(documents(spark, [(1, None), (2, " ")]))
    ) == [(1, 0, 1, True), (2, 0, 2, True)]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    path = rng.sample(range(150), 150)
    edges = [*zip(path, path[1:]), *((299, node) for node in range(150, 300)), (7, 7)]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    expected = [
        (node, root)
        for node, root in enumerate(find_component_roots(500, edges))
        if node != root
    ]
    assert (
        collect_sorted_tuples(
            connected_components(
                create_local_dataframe(spark, edges * 2, "one long, other long")
            )
        )
        == expected
    )
