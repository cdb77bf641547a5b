"""Search the design space of formulations that can be made from the material libraries."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gelsieve.functions.score import argmax_by_score
from gelsieve.functions.solubility import distance, has_coordinates, pairwise_distances
from gelsieve.operators.frames import alias_columns, union_by_name, with_missing_columns
from gelsieve.operators.libraries import Libraries
from gelsieve.operators.ordering import top_per_group
from gelsieve.operators.samples import with_formulation
from gelsieve.schema import (
    AXES,
    DISTANCES,
    MATERIAL_KEYS,
    MONOMER,
    POLYMER,
    PROBABILITY,
    SOLVENT,
    Material,
)
from gelsieve.settings import DEFAULTS, Settings
from gelsieve.sources.scratch import checkpointed, staged

# Target number of materials packed into one array.
BLOCK_SIZE = 1_000

# Maximum size in bytes at which the right side of a join is broadcast.
BROADCAST_BYTES = 8 * 2**20

# Larger joins spread each key over this many salt values, replicating the right side for each.
SALTS = 32

TRIPLES_PER_TASK = 2_000_000

# Approximate number of materials of each kind per tile: a million triples, regardless of library size.
TILE_EDGES = {MONOMER: 100, SOLVENT: 40, POLYMER: 250}

TILES_PER_TASK = 8

# Grid indices are clamped to this many cells from the origin.
_GRID_REACH = 1_000_000
_CELL = [f"cell_{axis}" for axis in AXES]


def materials_with_coordinates(libraries: Libraries, material: Material) -> DataFrame:
    """Return the materials in a library that have all three coordinates, without the SMILES column."""
    return (
        libraries[material]
        .filter(has_coordinates(material))
        .drop(material.column("smiles"))
    )


def _grid_cell_index(coordinate: str, radius: float) -> Column:
    # Cells are slightly wider than the radius, so rounding error cannot put neighbors in non-adjacent cells.
    index = F.col(coordinate) / (radius * 1.000001 or 1.0)
    return F.floor(F.greatest(F.least(index, F.lit(_GRID_REACH)), F.lit(-_GRID_REACH)))


def _with_grid_cell(rows: DataFrame, material: Material, radius: float) -> DataFrame:
    """Add the grid cell indices of each row's material."""
    cells = (_grid_cell_index(name, radius) for name in material.coordinates)
    return rows.withColumns(dict(zip(_CELL, cells)))


def _explode_neighbor_cells(
    rows: DataFrame, materials: list[Material], radius: float
) -> DataFrame:
    """Explode each row into one row per grid cell that neighbors all of its materials (at most 27)."""
    for cell, axis in zip(_CELL, AXES):
        indices = F.array(
            *(_grid_cell_index(material.column(axis), radius) for material in materials)
        )
        rows = rows.withColumn(
            cell,
            F.explode(F.sequence(F.array_max(indices) - 1, F.array_min(indices) + 1)),
        )
    return rows


def _measured(rows: DataFrame) -> tuple[int, int]:
    """Return the row count and estimated size in bytes: eight per value plus the length of any strings."""
    string_lengths = (
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in rows.dtypes
        if dtype == "string"
    )
    n_rows, n_bytes = rows.agg(
        F.count("*"), F.sum(sum(string_lengths, F.lit(8 * len(rows.columns))))
    ).first()
    return n_rows, n_bytes or 0


def _fan_out_join(
    rows: DataFrame, right_df: DataFrame, join_keys: list[str], right_bytes: int
) -> DataFrame:
    """Equi-join on low-cardinality keys with high fan-out, broadcasting the right side if possible.

    Adaptive query execution sizes partitions by input bytes and cannot see the fan-out, so the
    shuffle join salts the keys and uses a fixed partition count.
    """
    spark = rows.sparkSession
    broadcast_enabled = not spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    if broadcast_enabled and right_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(right_df), join_keys)
    salts = (
        F.pmod(F.hash(*rows.columns), F.lit(SALTS)),
        F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))),
    )
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    salted_left, salted_right = (
        side.withColumn("salt", salt).repartition(n_partitions, *join_keys, "salt")
        for side, salt in zip((rows, right_df), salts)
    )
    return salted_left.join(salted_right, [*join_keys, "salt"]).drop("salt")


def join_within_radius(
    rows: DataFrame,
    material: Material,
    right_df: DataFrame,
    right_materials: list[Material],
    radius: float,
) -> DataFrame:
    """Join each row to the ``right_df`` rows whose materials are all within ``radius`` of its ``material``.

    Uses an equi-join on grid cells as wide as the radius, so distant pairs are never compared.
    """
    neighbor_cells = staged(
        _explode_neighbor_cells(right_df, right_materials, radius), "grid-cells"
    )
    _, right_bytes = _measured(neighbor_cells)
    joined = _fan_out_join(
        _with_grid_cell(rows, material, radius), neighbor_cells, _CELL, right_bytes
    ).drop(*_CELL)
    for right_material in right_materials:
        joined = joined.filter(distance(material, right_material) <= radius)
    return joined


def _repartition_by_polymer(polymers: DataFrame, min_partitions: int = 1) -> DataFrame:
    """Repartition polymers before a fan-out. Spark would otherwise coalesce them based on input size."""
    cores = polymers.sparkSession.sparkContext.defaultParallelism
    return polymers.repartition(max(cores, min_partitions), "b_id")


def summarize_compatible_triples(libraries: Libraries, radius: float) -> DataFrame:
    """Count each polymer's triples with all three distances within ``radius``, and pick the lowest distance sum."""
    monomers, polymers, solvents = (
        materials_with_coordinates(libraries, m).select(m.key, *m.coordinates)
        for m in (MONOMER, POLYMER, SOLVENT)
    )
    pairs = join_within_radius(monomers, MONOMER, solvents, [SOLVENT], radius)
    triples = join_within_radius(
        _repartition_by_polymer(polymers), POLYMER, pairs, [MONOMER, SOLVENT], radius
    )
    a_c, a_b, b_c = pairwise_distances().values()
    sort_key = F.struct(F.round("distance_sum", 6), "a_id", "c_id", "distance_sum")
    count_cols = ["n_triples", "n_monomers", "n_solvents"]
    # collect_set aggregates map-side, whereas two distinct counts would shuffle every triple.
    n_monomers, n_solvents = (
        F.size(F.collect_set(key)).cast("long") for key in ("a_id", "c_id")
    )
    summary = (
        triples.withColumn("distance_sum", a_c + a_b + b_c)
        .groupBy("b_id")
        .agg(
            *alias_columns(
                dict(zip(count_cols, (F.count("*"), n_monomers, n_solvents)))
            ),
            F.min(sort_key).alias("best"),
        )
        .select("b_id", *count_cols, "best.a_id", "best.c_id", "best.distance_sum")
    )
    return (
        libraries[POLYMER]
        .select("b_id")
        .join(summary, "b_id", "left")
        .fillna(0, count_cols)
    )


class MaterialBlocks:
    """The materials of one library, packed into arrays of about ``block_size`` each."""

    def __init__(
        self, materials: DataFrame, material: Material, block_size: int = BLOCK_SIZE
    ):
        self.materials = checkpointed(materials)
        self.key = material.key
        self.count, self.bytes = _measured(self.materials)
        self.blocks = max(1, math.ceil(self.count / block_size))

    def offer_to(self, rows: DataFrame) -> DataFrame:
        """Cross join ``rows`` with the materials, generating the pairs lazily within each task.

        Callers reduce the Cartesian product in the same stage, so it is never shuffled or materialized.
        """
        block_id = (
            F.pmod(F.xxhash64(self.key), F.lit(self.blocks)).cast("int").alias("block")
        )
        blocks_df = self.materials.groupBy(block_id).agg(
            F.collect_list(F.struct("*")).alias("partners")
        )
        replicated = rows.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(self.blocks - 1)))
        )
        return _fan_out_join(replicated, blocks_df, ["block"], self.bytes).select(
            *rows.columns, F.inline("partners")
        )


def find_nearest_solvents(
    libraries: Libraries, count: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find the exact ``count`` nearest solvents for each polymer, ranked in ``rank_no``.

    A single block of solvents is searched by brute force. Larger libraries use an expanding radius,
    and each polymer is excluded from later passes once its nearest neighbors are resolved.
    """
    order_by = [F.round("hsp_dist_b_c", 6), "c_id"]

    def select_nearest(pairs: DataFrame) -> DataFrame:
        distances = pairs.select(
            "b_id", "c_id", "c_name", distance(POLYMER, SOLVENT).alias("hsp_dist_b_c")
        )
        return top_per_group(distances, ["b_id"], order_by, count)

    polymers = materials_with_coordinates(libraries, POLYMER).select(
        "b_id", *POLYMER.coordinates
    )
    all_solvents = materials_with_coordinates(libraries, SOLVENT).select(
        "c_id", "c_name", *SOLVENT.coordinates
    )
    # Ties are broken by ID, so only the lowest IDs among solvents with identical coordinates can qualify.
    candidates = top_per_group(all_solvents, SOLVENT.coordinates, ["c_id"], count).drop(
        "rank_no"
    )
    solvents = MaterialBlocks(candidates, SOLVENT, block_size)
    resolved_dfs = []
    for radius in _search_radii(solvents, count):
        matches = select_nearest(
            join_within_radius(polymers, POLYMER, solvents.materials, [SOLVENT], radius)
        )
        # Leave a margin, since a solvent just outside the radius could still tie after rounding.
        is_resolved = (F.col("rank_no") == count) & (
            F.col("hsp_dist_b_c") < radius - 2e-6
        )
        flagged = matches.withColumn(
            "is_sure", F.bool_or(is_resolved).over(Window.partitionBy("b_id"))
        )
        resolved_dfs.append(checkpointed(flagged.filter("is_sure").drop("is_sure")))
        polymers = checkpointed(polymers.join(resolved_dfs[-1], "b_id", "left_anti"))
        if polymers.isEmpty():
            break
    neighbors = union_by_name(
        [*resolved_dfs, select_nearest(solvents.offer_to(polymers))]
    )
    return neighbors.select("b_id", "rank_no", "c_id", "c_name", "hsp_dist_b_c")


def _search_radii(solvents: MaterialBlocks, count: int) -> list[float]:
    """Return doubling search radii, from one that covers about ``count`` solvents to one that covers most."""
    if solvents.blocks == 1:
        return []
    deciles = solvents.materials.approxQuantile(SOLVENT.coordinates, [0.1, 0.9], 0.01)
    extent = max(high - low for low, high in deciles)
    n_halvings = max(0, round(math.log(solvents.count / count, 8)))
    return (
        [extent / 2**step for step in range(n_halvings, -1, -1)] if extent > 0 else []
    )


class CandidateGrid:
    """All monomer-polymer-solvent triples with known coordinates, under one set of process settings."""

    def __init__(
        self,
        libraries: Libraries,
        process_params: Mapping[str, float],
        settings: Settings = DEFAULTS,
    ):
        self.polymers = checkpointed(libraries[POLYMER].drop("b_smiles"))
        self.monomers = MaterialBlocks(
            materials_with_coordinates(libraries, MONOMER), MONOMER
        )
        self.solvents = MaterialBlocks(
            materials_with_coordinates(libraries, SOLVENT), SOLVENT
        )
        self.triples_per_polymer = self.monomers.count * self.solvents.count
        self.process = {
            name: F.lit(float(value)) for name, value in process_params.items()
        }
        self.settings = settings

    def candidates(self) -> DataFrame:
        """Return the triples as an ML table. Polymers are repartitioned based on the expected output size."""
        n_partitions = math.ceil(
            self.polymers.count() * self.triples_per_polymer / TRIPLES_PER_TASK
        )
        polymers = _repartition_by_polymer(
            self.polymers.filter(has_coordinates(POLYMER)), n_partitions
        )
        triples = self.solvents.offer_to(self.monomers.offer_to(polymers))
        distances = pairwise_distances(self.settings.axis_weights)
        return with_formulation(
            triples.withColumns(self.process | distances), self.settings
        )

    def tiles(
        self,
        featurize: Callable[[DataFrame], DataFrame],
        array_lengths: Mapping[str, int],
    ) -> DataFrame:
        """Return the triples as tiles: rows with one array per kind of material, sorted by ID.

        A tile represents the Cartesian product of its arrays. Each element holds a material's ID, its
        coordinates and the array columns added by ``featurize``, whose names and lengths are given in
        ``array_lengths``. Polymers are featurized together with the process settings.
        """
        polymers = with_missing_columns(
            self.polymers.filter(has_coordinates(POLYMER)), MATERIAL_KEYS, "bigint"
        )
        material_blocks = {MONOMER: self.monomers, SOLVENT: self.solvents}
        counts = {POLYMER: polymers.count()} | {
            material: blocks.count for material, blocks in material_blocks.items()
        }
        n_blocks = {
            material: max(1, math.ceil(count / TILE_EDGES[material]))
            for material, count in counts.items()
        }

        def pack_blocks(materials: DataFrame, material: Material) -> DataFrame:
            block_id = F.pmod(F.xxhash64(material.key), F.lit(n_blocks[material])).cast(
                "int"
            )
            members = F.sort_array(
                F.collect_list(
                    F.struct(material.key, *material.coordinates, *array_lengths)
                )
            )
            return (
                featurize(materials)
                .groupBy(block_id.alias(material.column("block")))
                .agg(members.alias(material.kind))
            )

        tiles = pack_blocks(
            with_formulation(polymers.withColumns(self.process), self.settings), POLYMER
        )
        for material in material_blocks:
            block_ids = F.explode(F.sequence(F.lit(0), F.lit(n_blocks[material] - 1)))
            tiles = tiles.withColumn(material.column("block"), block_ids)
        cores = tiles.sparkSession.sparkContext.defaultParallelism
        tiles = tiles.repartition(
            max(cores, math.ceil(math.prod(n_blocks.values()) / TILES_PER_TASK))
        )
        for material, blocks in material_blocks.items():
            n_bytes = blocks.bytes + 8 * blocks.count * sum(array_lengths.values())
            tiles = _fan_out_join(
                tiles,
                pack_blocks(blocks.materials, material),
                [material.column("block")],
                n_bytes,
            )
        return tiles.select(*(material.kind for material in counts))

    def winners(self, formable: DataFrame) -> DataFrame:
        """Return the top-scoring triple for each polymer in the library.

        ``formable`` is pre-aggregated: each row is the best of ``n_formable`` triples predicted to gel.
        """
        best = argmax_by_score(F.col("score"), "a_id", "c_id", *DISTANCES, PROBABILITY)
        best_per_polymer = formable.groupBy("b_id").agg(
            F.sum("n_formable").alias("n_formable"), best.alias("best")
        )
        n_screened = F.when(
            has_coordinates(POLYMER), self.triples_per_polymer
        ).otherwise(0)
        top_candidates = self.polymers.join(best_per_polymer, "b_id", "left").select(
            "b_id",
            n_screened.cast("long").alias("n_screened"),
            F.coalesce("n_formable", F.lit(0)).alias("n_formable"),
            "best.*",
        )
        return with_formulation(
            top_candidates.withColumns(self.process), self.settings
        ).select(
            "b_id",
            "n_screened",
            "n_formable",
            "a_id",
            "c_id",
            "formulation_id",
            *DISTANCES,
            PROBABILITY,
            "score",
        )
