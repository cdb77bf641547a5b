"""Structured Streaming jobs. They reuse the batch operators, so streaming and batch results match.

Each job stores its checkpoint alongside its tables in ``output`` and returns the started queries.
With a trigger ``interval`` such as "5 minutes" a job keeps running; without one it processes the
available data and stops. No watermarks are used, because rows arriving months late must still count.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gelsieve.concurrency import run_concurrently
from gelsieve.models.fitted import ScreeningModel
from gelsieve.operators.edits import classify_edits, latest_edits
from gelsieve.operators.formulations import registry
from gelsieve.operators.libraries import Libraries
from gelsieve.operators.samples import (
    accepted_samples,
    enrich,
    ml_table,
    rejected_samples,
)
from gelsieve.operators.sheets import Sheets
from gelsieve.operators.summaries import daily_yield
from gelsieve.plans.enrichment import ENRICHED, QUARANTINE
from gelsieve.plans.ranking import PREDICTIONS
from gelsieve.schema import LIBRARY_KINDS, SAMPLE_KINDS
from gelsieve.settings import DEFAULTS, Settings
from gelsieve.sources import files
from gelsieve.sources.scratch import scratch_scope
from gelsieve.streaming.sinks import (
    BatchTable,
    start_append_sink,
    start_foreach_batch_sink,
    start_upsert_sink,
)

DAILY_YIELD = "daily_yield"
EDITED_ROWS = "edited_rows"
LEDGER = "ledger"
REGISTRY = "registry"

TABLE_KEYS = {
    DAILY_YIELD: ["made_on"],
    EDITED_ROWS: ["row_id"],
    REGISTRY: ["formulation_key"],
}


def get_batch_table(spark: SparkSession, output: str, name: str) -> BatchTable:
    """Return the `BatchTable` for ``name``, which is a table name defined above or a sheet kind."""
    return BatchTable(spark, files.join(output, name), TABLE_KEYS.get(name, ()))


def _start_table_upsert(
    updates_df: DataFrame, output: str, name: str, interval: str | None
) -> list[StreamingQuery]:
    return [start_upsert_sink(updates_df, TABLE_KEYS[name], output, name, interval)]


def start_enrichment_stream(
    raw_df: DataFrame,
    libraries: Libraries,
    output: str,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Append valid log rows to the enriched table and invalid rows to the quarantine table."""
    return [
        start_append_sink(
            enrich(raw_df, libraries, settings), output, ENRICHED, interval
        ),
        start_append_sink(
            rejected_samples(raw_df, settings), output, QUARANTINE, interval
        ),
    ]


def start_scoring_stream(
    raw_df: DataFrame,
    libraries: Libraries,
    classifier_path: str,
    regressor_path: str | None,
    output: str,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Score valid candidates with saved models and append the results; quarantine invalid ones."""
    model = ScreeningModel.load(raw_df.sparkSession, classifier_path, regressor_path)
    features_df = ml_table(accepted_samples(raw_df, settings), libraries, settings)
    return [
        start_append_sink(
            model.score(features_df, settings), output, PREDICTIONS, interval
        ),
        start_append_sink(
            rejected_samples(raw_df, settings), output, QUARANTINE, interval
        ),
    ]


def start_daily_yield_stream(
    raw_df: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Upsert the daily yield counts. The streaming state holds one row per day."""
    return _start_table_upsert(
        daily_yield(raw_df, settings), output, DAILY_YIELD, interval
    )


def start_registry_stream(
    raw_df: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Upsert into the formulation registry. The streaming state holds one row per formulation."""
    return _start_table_upsert(
        registry(accepted_samples(raw_df, settings), settings),
        output,
        REGISTRY,
        interval,
    )


def start_edits_stream(
    edits_df: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Upsert the latest state of each edited row, tolerating duplicate and late-arriving edits."""
    deduplicated_df = classify_edits(edits_df, settings).dropDuplicates(["edit_id"])
    return _start_table_upsert(
        latest_edits(deduplicated_df, n_edits=F.count("*")),
        output,
        EDITED_ROWS,
        interval,
    )


def start_workbook_ingestion_stream(
    workbooks_df: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Validate incoming workbooks, append rows from valid ones by kind, and record results in a ledger.

    Each file is validated independently, so the job is stateless. Each micro-batch releases its
    scratch tables when it finishes.
    """
    spark = workbooks_df.sparkSession

    @scratch_scope(spark)
    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        sheets = Sheets.from_workbooks(batch_df, settings)
        entries_df = sheets.library_entries()
        dfs_by_kind = {
            kind: entries_df.filter(F.col("kind") == kind) for kind in LIBRARY_KINDS
        }
        dfs_by_kind |= {
            kind: accepted_samples(sheets.samples([kind]), settings)
            for kind in SAMPLE_KINDS
        }
        run_concurrently(
            spark,
            [
                partial(get_batch_table(spark, output, kind).write, df, batch_id)
                for kind, df in dfs_by_kind.items()
            ],
        )
        # Write the ledger last, so every file it lists already has its rows committed.
        get_batch_table(spark, output, LEDGER).write(sheets.verdicts, batch_id)

    return [
        start_foreach_batch_sink(workbooks_df, ingest_batch, output, LEDGER, interval)
    ]
