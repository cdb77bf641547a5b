from __future__ import annotations

import math

import numpy as np
import pytest

from gelsieve.llm.impact_search import Shard, build_impact_index
from gelsieve.operators.frames import create_local_dataframe
from tests.comparing import collect_sorted_tuples
from tests.llm.corpora import with_conflicting_columns


def vectors(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(spark, rows, "vec_id long, embedding array<double>"),
        "impacts",
        "shard",
    )


def reference_top_k(embeddings: dict[int, list[float]], k: int) -> list[tuple]:
    impacts = {
        vec_id: [math.floor(64 * value) for value in vector]
        for vec_id, vector in embeddings.items()
    }
    results = []
    for query_id, query in sorted(impacts.items()):
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in impacts.items()
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    "spread, density", [(1, 1), (8, 1), (8, 0.1), (500, 1), (10**7, 0.5)]
)
def test_shard_search_matches_brute_force(spread, density):
    rng = np.random.default_rng(0)
    rows = (
        np.floor(rng.normal(0, spread, (400, 16))) * (rng.random((400, 16)) < density)
    ).astype(int)
    shard = Shard.build(np.arange(400), rows)
    scores = rows[:30] @ rows.T
    assert (np.diff(np.abs(shard.impacts)) <= 0).all()
    for expected, (ids, actual) in zip(scores, shard.search(rows[:30], 7), strict=True):
        assert ids.tolist() == np.argsort(-expected, kind="stable")[:7].tolist()
        assert (actual == expected[ids]).all()


def test_search_terminates_early_and_prunes_most_candidates():
    rows = np.floor(np.random.default_rng(0).normal(0, 8, (8000, 64))).astype(int)
    shard = Shard.build(np.arange(8000), rows)
    is_candidate, postings_read = shard.possible_members(rows[:20], 20)
    assert postings_read < 0.95 * len(shard.postings) and is_candidate.mean() < 0.1


def test_top_k_is_exact_for_edge_case_vectors_across_shards_and_blocks(spark):
    valid_embeddings = dict(
        enumerate(np.random.default_rng(1).normal(0, 0.2, (90, 6)).tolist())
    )
    valid_embeddings |= {vec_id: valid_embeddings[0] for vec_id in range(100, 140)}
    valid_embeddings |= {
        -5: [0.0] * 6,
        200: [],
        201: [0.5],
        202: [0.1] * 9,
        203: [1e6] * 6,
    }
    invalid_rows = [
        (300, None),
        (301, [0.1, None]),
        (302, [math.nan]),
        (303, [-math.inf]),
        (304, [1e300]),
        (None, [1.0]),
    ]
    df = vectors(
        spark,
        [
            *valid_embeddings.items(),
            *invalid_rows,
            (1, valid_embeddings[1]),
            (201, [0.9]),
        ],
    )
    result_df = build_impact_index(df, rows_per_shard=30).top_k(
        df, 20, skip_own_id=True, queries_per_block=70
    )
    assert collect_sorted_tuples(result_df) == reference_top_k(valid_embeddings, 20)


def test_top_k_handles_fewer_than_k_rows_and_empty_input(spark):
    embeddings = {1: [0.5], 2: [-0.25]}
    df = vectors(spark, list(embeddings.items()))
    empty_df = vectors(spark, [])
    index = build_impact_index(df)
    assert collect_sorted_tuples(
        index.top_k(df, 20, skip_own_id=True)
    ) == reference_top_k(embeddings, 20)
    assert (
        index.top_k(empty_df, 3).collect()
        == build_impact_index(empty_df).top_k(df, 3).collect()
        == []
    )
