"""Queries that aggregate experiment history by formulation and by material."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gelsieve.functions.solubility import distance
from gelsieve.operators import formulations, sketches, summaries
from gelsieve.operators.samples import labelled, with_materials
from gelsieve.queries.folder import DataFolder
from gelsieve.queries.sql import WITH_SAMPLES, unpivot_sql
from gelsieve.schema import MATERIALS, MONOMER, POLYMER, PROPERTY_NAMES, SOLVENT


def formulation_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every tested formulation with its replicate counts."""
    return formulations.build_formulation_catalog(
        DataFolder(spark, data_dir).experiments
    )


FORMULATION_CATALOG_SQL = f"""{WITH_SAMPLES}
    SELECT formulation_key, formulation_id, a_id, b_id, c_id, count(*) AS n_samples,
           count(label) AS n_labelled, count(*) FILTER (label = 1) AS n_formed,
           count(DISTINCT label) = 2 AS is_disputed,
           count(DISTINCT crosslink_min) AS n_crosslink_times, min(row_id) AS first_row_id
    FROM made GROUP BY ALL"""


def formulation_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct formulations whose short IDs collide. Increase ``id_digits`` if any are found."""
    data = DataFolder(spark, data_dir)
    return formulations.find_id_collisions(data.experiments, data.candidates)


FORMULATION_ID_COLLISIONS_SQL = f"""{WITH_SAMPLES}
    SELECT formulation_key, formulation_id, count(*) OVER (PARTITION BY formulation_id) AS n_keys,
           count(*) FILTER (is_made) AS n_experiments, count(*) FILTER (NOT is_made) AS n_candidates
    FROM (SELECT formulation_key, formulation_id, true AS is_made FROM made
          UNION ALL SELECT formulation_key, formulation_id, false FROM proposed)
    GROUP BY formulation_key, formulation_id QUALIFY n_keys > 1"""


def candidate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each candidate's formulation has already been tested, along with its results."""
    data = DataFolder(spark, data_dir)
    return formulations.with_history(data.candidates, data.experiments).select(
        "row_id",
        "formulation_id",
        "is_new",
        "n_samples",
        "n_labelled",
        "n_formed",
        "best_score",
        "best_row_id",
    )


CANDIDATE_HISTORY_SQL = f"""{WITH_SAMPLES}
    SELECT proposed.row_id, proposed.formulation_id, count(made.row_id) = 0 AS is_new,
           count(made.row_id) AS n_samples, count(made.label) AS n_labelled,
           count(*) FILTER (made.label = 1) AS n_formed, max(made.score) AS best_score,
           first(made.row_id ORDER BY made.score DESC, made.row_id)
               FILTER (made.score IS NOT NULL) AS best_row_id
    FROM proposed LEFT JOIN made USING (formulation_key) GROUP BY ALL"""


def replicate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each property's variability across replicates, which limits the variance a model can explain."""
    return formulations.compute_replicate_stats(DataFolder(spark, data_dir).experiments)


REPLICATE_STATS_SQL = f"""{WITH_SAMPLES}
    SELECT formulation_key, name AS property, count(value) AS n_readings, avg(value) AS mean_value,
           median(value) AS median_value,
           if(min(value) = max(value), 0, stddev_pop(value)) AS std_value,
           min(value) AS min_value, max(value) AS max_value
    FROM ({unpivot_sql("made", PROPERTY_NAMES)}) GROUP BY ALL HAVING count(value) >= 2"""


def formability_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gelation rate binned by polymer-solvent distance (width 2) and solids content (width 5)."""
    data = DataFolder(spark, data_dir)
    libraries = {material: data.library(material) for material in (POLYMER, SOLVENT)}
    samples_df = with_materials(labelled(data.experiments), libraries)
    distances_df = samples_df.withColumn("hsp_dist_b_c", distance(POLYMER, SOLVENT))
    return summaries.gelling_rate_by_band(distances_df, distance_step=2, solids_step=5)


FORMABILITY_BY_DISTANCE_SQL = f"""{WITH_SAMPLES}
    SELECT coalesce(floor(hsp_dist_b_c / 2) * 2, -1)::BIGINT AS distance_band,
           (floor(solids / 5) * 5)::BIGINT AS solids_band, count(*) AS n_samples,
           count(*) FILTER (label = 1) AS n_formed, avg(label) AS formable_rate,
           count(DISTINCT formulation_key) AS n_formulations
    FROM labelled GROUP BY ALL"""


def material_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage counts, gelation rate and median score for every library material."""
    data = DataFolder(spark, data_dir)
    return summaries.summarize_materials(data.experiments, data.libraries)


MATERIAL_SCORECARD_SQL = WITH_SAMPLES + " UNION ALL ".join(
    f"""
    SELECT '{m.kind}' AS kind, {m.key} AS material_id, {m.prefix}_name AS material_name,
           count(row_id) AS n_samples, count(DISTINCT formulation_key) AS n_formulations,
           count(label) AS n_labelled, avg(label) AS formable_rate, median(score) AS median_score
    FROM {m.prefix}_library LEFT JOIN made USING ({m.key}) GROUP BY ALL"""
    for m in MATERIALS
)


def approx_formulation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of tested formulations per monomer and per solvent."""
    samples_df = DataFolder(spark, data_dir).experiments
    return sketches.estimated_formulation_counts(samples_df, [MONOMER, SOLVENT])
