"""Queries on Hansen solubility parameter (HSP) distances between materials and their effect on gelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gelsieve.functions.solubility import HANSEN_WEIGHTS, pairwise_distances
from gelsieve.models.axis_weights import fit_axis_weights
from gelsieve.operators.design_space import (
    find_nearest_solvents,
    summarize_compatible_triples,
)
from gelsieve.operators.frames import explode_records
from gelsieve.operators.metrics import approx_roc_auc
from gelsieve.operators.samples import labelled, ml_table
from gelsieve.queries.folder import DataFolder
from gelsieve.queries.sql import WITH_SAMPLES, distance, expand_template
from gelsieve.schema import DISTANCES, MATERIAL_KEYS, POLYMER, SOLVENT

COMPATIBLE_RADIUS = 5.25


def nearest_solvents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three solvents most likely to dissolve each polymer batch, ranked by HSP distance."""
    data = DataFolder(spark, data_dir)
    return find_nearest_solvents(
        {m: data.library(m) for m in (POLYMER, SOLVENT)}, count=3
    )


NEAREST_SOLVENTS_SQL = f"""{WITH_SAMPLES}
    SELECT b_id, row_number() OVER (PARTITION BY b_id ORDER BY round(hsp_dist_b_c, 6), c_id)::INT
               AS rank_no, c_id, c_name, hsp_dist_b_c
    FROM (SELECT *, {distance("b", "c")} AS hsp_dist_b_c
          FROM b_library JOIN c_library ON {distance("b", "c")} IS NOT NULL)
    QUALIFY rank_no <= 3"""


def compatible_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each polymer batch's material triples with all pairwise distances within COMPATIBLE_RADIUS."""
    return summarize_compatible_triples(
        DataFolder(spark, data_dir).libraries, COMPATIBLE_RADIUS
    )


COMPATIBLE_TRIPLES_SQL = f"""{WITH_SAMPLES},
    triples AS (
        SELECT a_id, b_id, c_id,
               {distance("a", "c")} + {distance("a", "b")} + {distance("b", "c")} AS distance_sum
        FROM a_library JOIN c_library ON {distance("a", "c")} <= {COMPATIBLE_RADIUS}
        JOIN b_library ON {distance("a", "b")} <= {COMPATIBLE_RADIUS}
                      AND {distance("b", "c")} <= {COMPATIBLE_RADIUS})
    SELECT b_id, count(t.a_id) AS n_triples, count(DISTINCT t.a_id) AS n_monomers,
           count(DISTINCT t.c_id) AS n_solvents,
           {expand_template("first(t.@ ORDER BY round(t.distance_sum, 6), t.a_id, t.c_id) AS @",
                 ("a_id", "c_id", "distance_sum"))}
    FROM b_library LEFT JOIN triples t USING (b_id) GROUP BY b_id"""


def weighted_hsp_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unweighted and Hansen-weighted distances for each tested material triple."""
    data = DataFolder(spark, data_dir)
    triples = data.experiments.groupBy(*MATERIAL_KEYS).agg(
        F.count("*").alias("n_samples")
    )
    weighted_distances = pairwise_distances(HANSEN_WEIGHTS)
    return ml_table(triples, data.libraries).select(
        *triples.columns,
        *DISTANCES,
        *(
            value.alias(name.replace("hsp_dist", "weighted"))
            for name, value in weighted_distances.items()
        ),
    )


WEIGHTED_HSP_DISTANCES_SQL = f"""{WITH_SAMPLES}
    SELECT a_id, b_id, c_id, count(*) AS n_samples, {expand_template("@", DISTANCES)},
           {distance("a", "c", (4, 1, 1))} AS weighted_a_c,
           {distance("a", "b", (4, 1, 1))} AS weighted_a_b,
           {distance("b", "c", (4, 1, 1))} AS weighted_b_c
    FROM made_table GROUP BY ALL"""


def hsp_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how the polymer-solvent difference along each HSP axis affects gelling, per polymer family."""
    data = DataFolder(spark, data_dir)
    return fit_axis_weights(
        data.experiments, {m: data.library(m) for m in (POLYMER, SOLVENT)}
    )


def approx_distance_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC (within 0.01) of each negated distance as a gelling predictor, per polymer family."""
    samples = labelled(DataFolder(spark, data_dir).experiment_table).filter(
        "b_name IS NOT NULL"
    )
    distance_scores = explode_records(
        {"distance_name": F.lit(name), "score": -F.col(name)} for name in DISTANCES
    )
    scored = samples.select("b_name", "label", distance_scores)
    estimates = approx_roc_auc(
        scored, ["b_name", "distance_name"], bin_width=0.001, tolerance=0.005
    )
    return estimates.withColumnRenamed("auc", "approx_auc")
