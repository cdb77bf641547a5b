"""Queries that run a streaming job over all available input and return its saved output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gelsieve.plans.enrichment import ENRICHED, publish_libraries
from gelsieve.plans.ranking import PREDICTIONS
from gelsieve.queries.folder import DataFolder
from gelsieve.queries.screening import fit_forests, prediction_columns
from gelsieve.queries.sql import WITH_EDITS, WITH_SAMPLES, expand_template
from gelsieve.schema import COMPUTED_COLUMNS, MATERIAL_KEYS
from gelsieve.settings import QUICK, Settings
from gelsieve.sources.scratch import create_scratch_dir
from gelsieve.sources.tables import stream_table
from gelsieve.streaming import jobs
from gelsieve.streaming.sinks import read_append_table, wait_for

STREAMED_LOG_COLUMNS = (
    "row_id",
    "made_at",
    "sample_id",
    *MATERIAL_KEYS,
    "label",
    *COMPUTED_COLUMNS,
)


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the enriched experiment log by appending rows as they arrive."""
    output_dir = create_scratch_dir(spark, "enriching-stream")
    libraries = publish_libraries(DataFolder(spark, data_dir).libraries, output_dir)
    wait_for(
        jobs.start_enrichment_stream(
            stream_table(spark, data_dir, "experiments"), libraries, output_dir
        )
    )
    return read_append_table(spark, output_dir, ENRICHED).select(*STREAMED_LOG_COLUMNS)


STREAM_ENRICH_SQL = f"{WITH_SAMPLES} SELECT {expand_template('@', STREAMED_LOG_COLUMNS)} FROM made_table"


def stream_score_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = QUICK
) -> DataFrame:
    """Fit and save models, then score candidates as they arrive and return the predictions."""
    data = DataFolder(spark, data_dir, settings)
    output_dir = create_scratch_dir(spark, "scoring-stream")
    models = fit_forests(data).save(spark, output_dir)
    libraries = publish_libraries(data.libraries, output_dir)
    candidates = stream_table(spark, data_dir, "candidates")
    wait_for(
        jobs.start_scoring_stream(candidates, libraries, *models, output_dir, settings)
    )
    predictions = read_append_table(spark, output_dir, PREDICTIONS)
    return predictions.select("row_id", "formulation_id", *prediction_columns(settings))


def stream_workbook_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploaded workbooks and return each one's validation status and ingested row count."""
    output_dir = create_scratch_dir(spark, "workbook-intake")
    wait_for(
        jobs.start_workbook_ingestion_stream(
            stream_table(spark, data_dir, "workbooks"), output_dir
        )
    )
    ledger = jobs.get_batch_table(spark, output_dir, jobs.LEDGER).read()
    return ledger.select("file_path", "kind", "verdict", "n_data_rows", "n_rows_taken")


def stream_daily_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily lab yield by event time, counting late rows on their ``made_at`` date."""
    output_dir = create_scratch_dir(spark, "daily-yield")
    wait_for(
        jobs.start_daily_yield_stream(
            stream_table(spark, data_dir, "experiments"), output_dir
        )
    )
    return jobs.get_batch_table(spark, output_dir, jobs.DAILY_YIELD).read()


STREAM_DAILY_YIELD_SQL = f"""{WITH_SAMPLES}
    SELECT make_timestamp(epoch_us(made_at))::DATE AS made_on, count(*) AS n_rows,
           count(fault) AS n_rejected, count(label) FILTER (fault IS NULL) AS n_labelled,
           count(*) FILTER (fault IS NULL AND label = 1) AS n_formed,
           count(score) FILTER (fault IS NULL) AS n_complete,
           avg(label) FILTER (fault IS NULL) AS formable_rate,
           max(score) FILTER (fault IS NULL) AS best_score
    FROM log_rows WHERE made_at IS NOT NULL GROUP BY ALL"""


def stream_formulation_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the registry with each formulation's replicate count and best sample."""
    output_dir = create_scratch_dir(spark, "formulation-registry")
    wait_for(
        jobs.start_registry_stream(
            stream_table(spark, data_dir, "experiments"), output_dir
        )
    )
    return jobs.get_batch_table(spark, output_dir, jobs.REGISTRY).read()


STREAM_FORMULATION_REGISTRY_SQL = f"""{WITH_SAMPLES}
    SELECT formulation_key, formulation_id, count(*) AS n_samples,
           count(*) FILTER (label = 1) AS n_formed, min(made_at) AS first_made_at,
           max(made_at) AS last_made_at, max(score) AS best_score,
           first(row_id ORDER BY score DESC, row_id) FILTER (score IS NOT NULL) AS best_row_id
    FROM made GROUP BY ALL"""


def stream_apply_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the edit stream and return the latest state of each edited row."""
    output_dir = create_scratch_dir(spark, "edit-stream")
    wait_for(
        jobs.start_edits_stream(stream_table(spark, data_dir, "log_edits"), output_dir)
    )
    return (
        jobs.get_batch_table(spark, output_dir, jobs.EDITED_ROWS)
        .read()
        .select(
            "row_id",
            "edit_id",
            "edited_at",
            "n_edits",
            "row_state",
            "formulation_id",
            "label",
            "score",
        )
    )


STREAM_APPLY_EDITS_SQL = f"""{WITH_EDITS}
    SELECT row_id, edit_id, edited_at, n_edits,
           if(is_deleted, 'deleted', coalesce(fault, 'accepted')) AS row_state,
           {expand_template("CASE WHEN row_state = 'accepted' THEN @ END AS @",
                 ("formulation_id", "label", "score"))}
    FROM latest_edits
    JOIN (SELECT row_id, count(DISTINCT edit_id) AS n_edits FROM log_edits GROUP BY row_id)
    USING (row_id)"""
