"""Synthetic material libraries and an experiment log for tests, including missing feature values."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

from gelsieve.operators.frames import create_local_dataframe
from gelsieve.operators.libraries import Libraries
from gelsieve.operators.samples import ml_table, with_formulation
from gelsieve.schema import MATERIALS
from gelsieve.sources.scratch import staged

N_MATERIALS = 9


def libraries(spark: SparkSession) -> Libraries:
    """Build libraries in which materials 0 and 1 differ only by ID and material 8 has null descriptors."""
    rng, library_dfs = random.Random(1), {}
    for material in MATERIALS:
        descriptors = [
            [rng.uniform(1, 20) for _ in material.descriptors]
            for _ in range(N_MATERIALS - 2)
        ]
        descriptors = [descriptors[0], *descriptors, [None] * len(material.descriptors)]
        rows = [
            (material_id, f"name {material_id // 2}", "C", *values)
            for material_id, values in enumerate(descriptors)
        ]
        fields = [
            "id long",
            "name string",
            "smiles string",
            *(f"{name} double" for name in material.descriptors),
        ]
        library_dfs[material] = create_local_dataframe(
            spark, rows, ", ".join(map(material.column, fields))
        )
    return library_dfs


def make_ml_table(spark: SparkSession, n_rows: int = 400) -> DataFrame:
    """Build an ML table whose ``label``, ``vth`` and ``toughness`` depend on numeric and categorical features."""
    samples_df = spark.range(n_rows, numPartitions=1).selectExpr(
        "id AS row_id",
        *(
            f"pmod(xxhash64(id, '{material.key}'), {N_MATERIALS}) AS {material.key}"
            for material in MATERIALS
        ),
        "id % 7 / 7D AS ratio",
        "5D + id % 13 AS solids",
        "nullif(15D * (id % 4), 0) AS crosslink_min",
        "array('p', 'n', NULL)[id % 3] AS type_pn",
    )
    ml_df = ml_table(with_formulation(samples_df), libraries(spark)).selectExpr(
        "*",
        "int(nvl(hsp_dist_b_c, 12) + row_id % 5 + if(a_name = 'name 1', 6, 0) < 15) AS label",
        "nvl(hsp_dist_a_b, 9) * ratio + if(type_pn = 'p', 3, 0) AS vth",
        "nvl(hsp_dist_a_c, 9) + solids + if(c_name = 'name 2', 20, 0) AS toughness",
    )
    return staged(ml_df, "made-up-log")
