"""Jobs that incrementally apply edits and library updates to a published enriched log.

The log is bucketed by ``row_id`` range, and an update rewrites only the affected buckets. An
unbucketed log is converted to buckets on its first update.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gelsieve.concurrency import run_concurrently
from gelsieve.operators.edits import (
    EDIT_ORDER,
    OLD_DISTANCES,
    apply_edits,
    latest_edits,
    drop_superseded_edits,
    refresh_distances,
    replacement_rows,
    exclude_row_ids,
)
from gelsieve.operators.frames import lookup_join, union_by_name
from gelsieve.operators.libraries import Libraries, upsert_library, split_by_kind
from gelsieve.operators.samples import (
    enrich,
    rejected_samples,
    require_valid_process_settings,
)
from gelsieve.operators.sheets import Sheets
from gelsieve.plans.enrichment import ENRICHED, LIBRARIES, QUARANTINE, publish_libraries
from gelsieve.schema import LIBRARY_KINDS, MATERIALS
from gelsieve.settings import DEFAULTS, Settings
from gelsieve.sources import files
from gelsieve.sources.outputs import (
    RangeBucketIndex,
    publish_table,
    read_published,
    list_versions,
)
from gelsieve.sources.scratch import staged

APPLIED_EDITS = "applied_edits"
QUARANTINED_EDITS = "quarantined_edits"

ROWS_PER_BUCKET = 4_000_000


def initialize_log(
    raw_df: DataFrame,
    libraries: Libraries,
    output_dir: str,
    settings: Settings = DEFAULTS,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Enrich a log and publish it in buckets for incremental updates. Invalid rows are quarantined."""
    if settings.strict:
        require_valid_process_settings(raw_df, settings)
    bucket_index = _plan_buckets(raw_df, rows_per_bucket)
    writers = [
        partial(
            bucket_index.publish,
            enrich(raw_df, libraries, settings),
            files.join(output_dir, ENRICHED),
        ),
        partial(
            publish_table,
            rejected_samples(raw_df, settings),
            files.join(output_dir, QUARANTINE),
        ),
    ]
    return run_concurrently(raw_df.sparkSession, writers)[0]


def merge_edits(
    edits_df: DataFrame,
    libraries: Libraries,
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply updates, inserts and deletes to the enriched log in ``output_dir`` and return the result.

    An invalid edit stays in quarantine until a newer edit for its row arrives. A ledger tracks the last
    edit applied to each row, including deletes, so stale edits that arrive in a later merge are
    ignored. The ledger is published last, so an interrupted merge can safely be retried.
    """
    spark = edits_df.sparkSession
    log_path, ledger_path, quarantine_path = (
        files.join(output_dir, n) for n in (ENRICHED, APPLIED_EDITS, QUARANTINED_EDITS)
    )
    ledger_columns = ["row_id", *EDIT_ORDER]
    applied_df = (
        read_published(spark, ledger_path)
        if list_versions(spark, ledger_path)
        else edits_df.select(ledger_columns).limit(0)
    )

    pending_df = staged(
        drop_superseded_edits(latest_edits(edits_df), applied_df), "winning-edits"
    )
    if pending_df.isEmpty():
        return read_published(spark, log_path)
    rejected_df = rejected_samples(replacement_rows(pending_df), settings)
    if list_versions(spark, quarantine_path):
        rejected_df = union_by_name(
            [
                exclude_row_ids(read_published(spark, quarantine_path), pending_df),
                rejected_df,
            ]
        )
    merge = partial(
        _rewrite_buckets,
        log_path,
        pending_df,
        lambda df: apply_edits(df, pending_df, libraries, settings),
    )
    merged_df, _ = run_concurrently(
        spark, [merge, partial(publish_table, rejected_df, quarantine_path)]
    )
    publish_table(
        latest_edits(applied_df.unionByName(pending_df.select(ledger_columns))),
        ledger_path,
    )
    return merged_df


def refresh_libraries(
    sheet_rows_df: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert library sheets into the libraries in ``output_dir`` and update the log's distances.

    Only samples that use a material whose coordinates changed are re-enriched. Returns those whose
    distances changed, with the previous values in ``old_dist_*``. Unchanged tables get no new version.
    The libraries are published last, so an interrupted refresh can safely be retried.
    """
    spark = sheet_rows_df.sparkSession
    log_path = files.join(output_dir, ENRICHED)
    merged_df = Sheets(sheet_rows_df, settings, LIBRARY_KINDS).merged_library()
    incoming = split_by_kind(staged(merged_df, "sheet-libraries"))
    existing = {
        m: read_published(spark, files.join(output_dir, LIBRARIES, m.kind))
        for m in MATERIALS
    }
    change_counts = run_concurrently(
        spark, [incoming[m].subtract(existing[m]).count for m in MATERIALS]
    )
    updated = {
        m: upsert_library(existing[m], incoming[m], m)
        for m, count in zip(MATERIALS, change_counts)
        if count
    }

    flagged_df = read_published(spark, log_path).withColumn(
        "_is_affected", F.lit(False)
    )
    for material in updated:
        diff_columns = [material.key, *material.coordinates]
        changed_materials_df = (
            incoming[material]
            .select(diff_columns)
            .subtract(existing[material].select(diff_columns))
        )
        joined_df = lookup_join(
            flagged_df,
            changed_materials_df.select(material.key, F.lit(True).alias("_shifted")),
            material.key,
        )
        flagged_df = joined_df.withColumn(
            "_is_affected", F.coalesce("_shifted", "_is_affected")
        ).drop("_shifted")
    refreshed_df = refresh_distances(
        flagged_df.filter("_is_affected"), existing | updated, settings
    )
    changed_df = staged(
        refreshed_df.filter("is_moved").drop("is_moved", "_is_affected"),
        "moved-samples",
    )

    if not changed_df.isEmpty():
        _rewrite_buckets(
            log_path,
            changed_df,
            lambda df: union_by_name(
                [
                    exclude_row_ids(df, changed_df),
                    changed_df.drop(*OLD_DISTANCES.values()),
                ]
            ),
        )
    if updated:
        publish_libraries(updated, output_dir)
    return changed_df


def _plan_buckets(
    df: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET
) -> RangeBucketIndex:
    """Size the ``row_id`` ranges to average ``rows_per_bucket`` rows, accounting for sparse IDs."""
    row_count, min_id, max_id = df.agg(
        F.count("row_id"), F.min("row_id"), F.max("row_id")
    ).first()
    ids_per_row = (max_id - min_id + 1) / row_count if row_count else 1
    return RangeBucketIndex(
        "row_id", min(math.ceil(rows_per_bucket * ids_per_row), 2**62)
    )


def _rewrite_buckets(
    log: str, changed: DataFrame, change: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``change`` to the buckets containing the ``changed`` row IDs and return the updated log."""
    spark = changed.sparkSession
    if bucket_index := RangeBucketIndex.of(spark, log):
        affected_buckets = bucket_index.holding(changed)
        return bucket_index.publish(
            change(bucket_index.read(spark, log, affected_buckets)),
            log,
            affected_buckets,
        )
    unbucketed_df = read_published(spark, log)
    return _plan_buckets(unbucketed_df).publish(change(unbucketed_df), log)
