"""Change data capture for the log and libraries. Edits may be late, out of order or duplicated."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gelsieve.operators.frames import (
    last_per_key,
    union_by_name,
    with_columns_evaluated_once,
)
from gelsieve.operators.libraries import Libraries
from gelsieve.operators.samples import (
    enrich,
    parse_samples,
    with_distances,
    with_measured_score,
)
from gelsieve.schema import DISTANCES
from gelsieve.settings import DEFAULTS, Settings

EDIT_ORDER = ("edited_at", "edit_id")

# A distance that differs by no more than this tolerance is reported as unchanged.
DISTANCE_TOLERANCE = 1e-6

OLD_DISTANCES = {name: name.replace("hsp_", "old_") for name in DISTANCES}


def latest_edits(edits: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest edit per ``row_id``, breaking ties by the highest ``edit_id``."""
    return last_per_key(edits, ["row_id"], EDIT_ORDER, **aggregates)


def classify_edits(edits: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Classify each edit as "deleted", a fault or "accepted", with the new values if accepted."""
    state = F.when(F.col("is_deleted"), "deleted").otherwise(
        F.coalesce("fault", F.lit("accepted"))
    )
    is_accepted = F.col("row_state") == "accepted"
    value_cols = ("formulation_id", "label", "score")
    return (
        with_measured_score(parse_samples(edits, settings), settings)
        .withColumn("row_state", state)
        .select(
            "row_id",
            "edit_id",
            "edited_at",
            "row_state",
            *(F.when(is_accepted, F.col(name)).alias(name) for name in value_cols),
        )
    )


def audit_formulation_ids(
    samples: DataFrame, edits: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each edited sample's stored formulation ID with the ID from its latest edit."""
    stored = samples.select("row_id", F.col("formulation_id").alias("frozen_id"))
    current = latest_edits(classify_edits(edits, settings).drop("label", "score"))
    state = F.col("row_state")
    current_id = F.col("formulation_id")
    outcome = (
        F.when(state == "deleted", "deleted")
        .when(state != "accepted", "invalid")
        .when(current_id == F.col("frozen_id"), "same")
        .otherwise("changed")
    )
    return stored.join(current, "row_id").select(
        "row_id",
        "edit_id",
        "frozen_id",
        current_id.alias("current_id"),
        outcome.alias("outcome"),
    )


def drop_superseded_edits(latest: DataFrame, applied: DataFrame) -> DataFrame:
    """Filter `latest_edits` to the rows for which no newer edit has already been applied.

    Reapplying the same edit is idempotent, and restores it if the log has since been rebuilt.
    """
    applied_versions = applied.select("row_id", F.struct(*EDIT_ORDER).alias("applied"))
    is_current = F.col("applied").isNull() | (F.struct(*EDIT_ORDER) >= F.col("applied"))
    return (
        latest.join(applied_versions, "row_id", "left")
        .filter(is_current)
        .drop("applied")
    )


def replacement_rows(latest: DataFrame) -> DataFrame:
    """Return the raw rows to upsert, excluding deletions."""
    return latest.filter(~F.col("is_deleted")).drop("is_deleted")


def exclude_row_ids(df: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows whose ``row_id`` is not in ``excluded``."""
    return df.join(excluded.select("row_id"), "row_id", "left_anti")


def apply_edits(
    enriched: DataFrame,
    latest: DataFrame,
    libraries: Libraries,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge `latest_edits` into the enriched log, re-enriching only the edited rows.

    A row is removed from the log if its edit is a deletion or fails validation.
    """
    return union_by_name(
        [
            exclude_row_ids(enriched, latest),
            enrich(replacement_rows(latest), libraries, settings),
        ]
    )


def refresh_distances(
    enriched: DataFrame, libraries: Libraries, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recompute the distances, keeping the stored ones as ``old_dist_*`` and adding ``is_moved``."""

    def has_changed(old: Column, new: Column) -> Column:
        exceeds_tolerance = F.abs(new - old) > DISTANCE_TOLERANCE
        return ~old.eqNullSafe(new) & F.coalesce(exceeds_tolerance, F.lit(True))

    any_changed = reduce(
        or_, (has_changed(F.col(old), F.col(new)) for new, old in OLD_DISTANCES.items())
    )
    refreshed = with_distances(
        enriched.withColumnsRenamed(OLD_DISTANCES), libraries, settings
    )
    return with_columns_evaluated_once(refreshed, {"is_moved": any_changed})
