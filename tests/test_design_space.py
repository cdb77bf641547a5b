"""Tests comparing solubility-space searches with brute-force results."""

from __future__ import annotations

import math
import random

import pytest

from gelsieve.operators import design_space
from gelsieve.operators.design_space import (
    MaterialBlocks,
    find_nearest_solvents,
    summarize_compatible_triples,
)
from gelsieve.operators.frames import create_local_dataframe
from gelsieve.schema import MATERIALS, MONOMER, POLYMER, SOLVENT
from gelsieve.sources.scratch import staged
from tests.comparing import collect_sorted_tuples


def generate_points(count, seed):
    """Generate points on a coarse lattice to produce many distance ties, plus two distant outliers."""
    rng = random.Random(seed)
    lattice = [tuple(rng.randint(-6, 6) / 2 for _ in range(3)) for _ in range(count)]
    return dict(enumerate([*lattice, (500.0 * seed, 0.0, 0.0), (1e15, 1e15, -1e15)]))


POINTS = {
    MONOMER: generate_points(25, 1),
    POLYMER: generate_points(40, 2),
    SOLVENT: generate_points(60, 3),
}


@pytest.fixture(scope="module")
def scattered(spark):
    def make_library_df(material):
        coordinates = ", ".join(f"{name} double" for name in material.coordinates)
        schema = f"{material.key} long, {material.column('name')} string, {coordinates}"
        rows = [(key, None, *point) for key, point in POINTS[material].items()]
        return create_local_dataframe(
            spark, [*rows, (-1, "unplaced", 0.0, None, 0.0)], schema
        )

    return {material: make_library_df(material) for material in MATERIALS}


@pytest.mark.parametrize("block_size", [1_000, 8])
def test_nearest_solvents_match_brute_force_across_block_sizes(scattered, block_size):
    def get_nearest_solvent_ids(point):
        solvents = POINTS[SOLVENT]
        return sorted(
            solvents, key=lambda c_id: round(math.dist(point, solvents[c_id]), 6)
        )[:3]

    expected = [
        (b_id, rank_no, c_id)
        for b_id, point in POINTS[POLYMER].items()
        for rank_no, c_id in enumerate(get_nearest_solvent_ids(point), 1)
    ]
    assert (
        collect_sorted_tuples(
            find_nearest_solvents(scattered, 3, block_size), "b_id", "rank_no", "c_id"
        )
        == expected
    )


@pytest.mark.parametrize("radius", [0.0, 2.5])
def test_grid_join_finds_all_compatible_triples(scattered, radius):
    def count_compatible_triples(b):
        return sum(
            max(math.dist(a, b), math.dist(b, c), math.dist(a, c)) <= radius
            for a in POINTS[MONOMER].values()
            for c in POINTS[SOLVENT].values()
        )

    expected = [
        (-1, 0),
        *(
            (b_id, count_compatible_triples(point))
            for b_id, point in POINTS[POLYMER].items()
        ),
    ]
    assert (
        collect_sorted_tuples(
            summarize_compatible_triples(scattered, radius), "b_id", "n_triples"
        )
        == expected
    )


def test_cross_join_is_complete_when_library_exceeds_broadcast_limit(
    spark, scattered, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(design_space, "BROADCAST_BYTES", 10)
    joined_df = MaterialBlocks(scattered[SOLVENT], SOLVENT, block_size=8).offer_to(
        spark.range(3)
    )
    expected = [(row, c_id) for row in range(3) for c_id in (-1, *POINTS[SOLVENT])]
    assert collect_sorted_tuples(joined_df, "id", "c_id") == expected


def test_skewed_grid_cell_is_split_across_partitions(spark, configure):
    def make_library_at_origin(material, count):
        coordinates = (f"0D {axis}" for axis in material.coordinates)
        return staged(
            spark.range(count).selectExpr(f"id {material.key}", *coordinates), "library"
        )

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    pairs_df = design_space.join_within_radius(
        make_library_at_origin(POLYMER, 2_000),
        POLYMER,
        make_library_at_origin(SOLVENT, 5),
        [SOLVENT],
        1,
    )
    partition_sizes = [
        size
        for _, size in pairs_df.selectExpr("spark_partition_id() task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) < 4_000


def test_compatible_triples_plan_has_single_grid_join(scattered, capsys):
    summarize_compatible_triples(scattered, 2.0).explain()
    assert (
        sum("Join [cell_" in line for line in capsys.readouterr().out.splitlines()) == 1
    )
