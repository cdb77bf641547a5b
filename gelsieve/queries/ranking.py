"""Queries that rank experiment samples by the score of their measured properties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gelsieve.operators import ranking
from gelsieve.operators.fronts import compute_pareto_front
from gelsieve.operators.samples import with_measured_score
from gelsieve.operators.sketches import approx_score_percentiles
from gelsieve.plans.ranking import rank_log
from gelsieve.queries.folder import DataFolder
from gelsieve.queries.sql import WITH_SAMPLES, expand_template, unpivot_sql, score
from gelsieve.schema import POLYMER, PROPERTIES, PROPERTY_NAMES
from gelsieve.sources.scratch import create_scratch_dir
from gelsieve.sources.tables import read_table

SCENARIOS = {
    "all": PROPERTY_NAMES,
    "electrical": PROPERTY_NAMES[:8],
    "mechanical": PROPERTY_NAMES[8:],
}
PARETO_WEIGHTS = {
    prop.name: prop.weight for prop in PROPERTIES if abs(prop.weight) >= 0.1
}


def rank_measured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all samples by measured score and export the ranking as CSV."""
    experiments = read_table(spark, data_dir, "experiments")
    return rank_log(experiments, create_scratch_dir(spark, "measured-ranking")).rows


RANK_MEASURED_SQL = f"""{WITH_SAMPLES}
    SELECT row_id, sample_id, formulation_id, score,
           row_number() OVER (ORDER BY score DESC NULLS LAST, row_id) AS rank_no
    FROM made"""


def rank_by_target_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 samples for each property subset: all, electrical and mechanical."""
    return ranking.best_per_scenario(
        DataFolder(spark, data_dir).experiments, SCENARIOS, count=50
    )


RANK_BY_TARGET_SUBSET_SQL = f"""{WITH_SAMPLES}
    SELECT scenario, row_number() OVER (PARTITION BY scenario ORDER BY score DESC, row_id)::INT
               AS rank_no, row_id, formulation_id, score
    FROM (SELECT row_id, formulation_id, unnest(['all', 'electrical', 'mechanical']) AS scenario,
                 unnest([{score()}, {score(PROPERTIES[:8])}, {score(PROPERTIES[8:])}]) AS score
          FROM made)
    WHERE score IS NOT NULL QUALIFY rank_no <= 50"""


def top_formulations_by_polymer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 formulations per polymer family by the mean score of replicates that gelled."""
    data = DataFolder(spark, data_dir)
    return ranking.best_formulations_per_family(
        data.experiments, data.library(POLYMER), count=10
    )


TOP_FORMULATIONS_BY_POLYMER_SQL = f"""{WITH_SAMPLES}
    SELECT b_name, row_number() OVER (
               PARTITION BY b_name ORDER BY round(avg(score), 6) DESC, formulation_key)::INT AS rank_no,
           formulation_key, formulation_id, count(*) AS n_samples, avg(score) AS mean_score
    FROM complete JOIN b_library USING (b_id) WHERE label = 1 AND b_name IS NOT NULL
    GROUP BY b_name, formulation_key, formulation_id QUALIFY rank_no <= 10"""


def score_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each property's contribution to the score, which is a weighted sum of unnormalized values."""
    return ranking.property_contributions(DataFolder(spark, data_dir).experiments)


SCORE_CONTRIBUTIONS_SQL = f"""{WITH_SAMPLES},
    weights(name, weight) AS (
        VALUES {", ".join(f"('{prop.name}', {prop.weight}::DOUBLE)" for prop in PROPERTIES)}),
    parts AS (
        SELECT name, weight * value AS part,
               row_number() OVER (PARTITION BY row_id ORDER BY abs(part) DESC, place) AS standing
        FROM ({unpivot_sql("complete", PROPERTY_NAMES)}) JOIN weights USING (name))
    SELECT name AS property, weight, avg(part) AS mean_contribution,
           sum(abs(part)) / nullif((SELECT sum(abs(part)) FROM parts), 0) AS share,
           count(*) FILTER (standing = 1) AS n_dominant
    FROM weights LEFT JOIN parts USING (name) GROUP BY name, weight"""


def approx_score_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate 50th, 90th and 99th score percentiles per solvent."""
    scored = with_measured_score(DataFolder(spark, data_dir).experiments)
    return approx_score_percentiles(
        scored, "c_id", percents=(50, 90, 99), rank_error=0.005
    )


def pareto_front(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-dominated samples across the seven most heavily weighted properties."""
    front = compute_pareto_front(
        DataFolder(spark, data_dir).experiments, PARETO_WEIGHTS
    )
    return front.select("row_id", "sample_id", "formulation_id", *PARETO_WEIGHTS)


_BETTER_SQL = [
    (name, "<" if weight < 0 else ">") for name, weight in PARETO_WEIGHTS.items()
]

PARETO_FRONT_SQL = f"""{WITH_SAMPLES},
    competing AS (SELECT * FROM made WHERE {expand_template("@ IS NOT NULL", PARETO_WEIGHTS, " AND ")})
    SELECT row_id, sample_id, formulation_id, {expand_template("@", PARETO_WEIGHTS)}
    FROM competing own ANTI JOIN competing rival
    ON {" AND ".join(f"rival.{name} {op}= own.{name}" for name, op in _BETTER_SQL)}
    AND ({" OR ".join(f"rival.{name} {op} own.{name}" for name, op in _BETTER_SQL)})"""
