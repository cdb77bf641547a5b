"""Data quality reports on what is dropped during cleaning, and why."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gelsieve.functions.cells import to_number
from gelsieve.functions.formulation import first_setting_error
from gelsieve.functions.score import has_all_targets
from gelsieve.functions.solubility import has_coordinates
from gelsieve.functions.statistics import sums
from gelsieve.operators.frames import (
    explode_records,
    create_local_dataframe,
    union_by_name,
    with_columns_evaluated_once,
)
from gelsieve.operators.libraries import Libraries
from gelsieve.operators.samples import (
    accepted_samples,
    explode_materials,
    parse_samples,
)
from gelsieve.schema import FAULTS, SETTING_FAULTS
from gelsieve.settings import DEFAULTS, Settings


def validate_files(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count rows by fault per ``source_file``, and report the fault and row that fail a strict run."""
    fault = F.col("fault")
    first_bad_row_ids = (
        F.min(F.when(fault == name, F.col("row_id"))) for name in SETTING_FAULTS
    )
    counts = (
        parse_samples(raw, settings)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(fault.isNull()).alias("n_accepted"),
            *(F.count_if(fault == name).alias(f"n_{name}") for name in FAULTS),
            F.coalesce(*first_bad_row_ids).alias("first_bad_row_id"),
        )
    )
    status = F.coalesce(first_setting_error(), F.lit("ok")).alias("verdict")
    return counts.select(*counts.columns[:-1], status, "first_bad_row_id")


def profile_numeric_cells(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count null, numeric and unparseable cells per string column, with the most common bad value."""
    cell = F.col("cell")
    number = F.col("number")
    unparsed_value = F.col("lost")
    cells = raw.select(
        explode_records({"column_name": F.lit(c), "cell": F.col(c)} for c in columns)
    )
    partial_stats = (
        with_columns_evaluated_once(cells, {"number": to_number("cell")})
        .groupBy("column_name", F.when(number.isNull(), cell).alias("lost"))
        .agg(
            F.count_if(cell.isNull()).alias("n_null"),
            F.count(number).alias("n_numbers"),
            F.count_if(cell.isNotNull() & number.isNull()).alias("n_unreadable"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
        )
    )
    all_columns = create_local_dataframe(
        raw.sparkSession, zip(columns), "column_name string"
    )
    top_unparsed = F.min(
        F.when(
            unparsed_value.isNotNull(), F.struct(-F.col("n_unreadable"), unparsed_value)
        )
    )
    count_cols = ["n_null", "n_numbers", "n_unreadable"]
    return (
        union_by_name([partial_stats, all_columns])
        .groupBy("column_name")
        .agg(
            *sums(*count_cols),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            top_unparsed["lost"].alias("top_unreadable"),
        )
        .fillna(0, count_cols)
    )


def materials_without_distances(
    experiments: DataFrame, candidates: DataFrame, libraries: Libraries
) -> DataFrame:
    """Report usage counts for materials in accepted samples that lack a library entry or coordinate."""
    is_experiment = F.col("is_made")
    material_refs = union_by_name(
        samples.select(
            explode_materials(), "source_file", F.lit(from_experiments).alias("is_made")
        )
        for samples, from_experiments in ((experiments, True), (candidates, False))
    )
    usage = material_refs.groupBy("kind", "material_id").agg(
        F.count_if(is_experiment).alias("n_experiments"),
        F.count_if(~is_experiment).alias("n_candidates"),
        F.count_distinct(F.when(is_experiment, F.col("source_file"))).alias("n_files"),
    )
    library_entries = union_by_name(
        library.select(
            F.lit(material.kind).alias("kind"),
            F.col(material.key).alias("material_id"),
            has_coordinates(material).alias("is_placed"),
        )
        for material, library in libraries.items()
    )
    has_coords = F.col("is_placed")
    problem = F.when(has_coords.isNull(), "unlisted").when(
        ~has_coords, "no_coordinates"
    )
    return (
        usage.join(library_entries, ["kind", "material_id"], "left")
        .select("kind", "material_id", problem.alias("problem"), *usage.columns[2:])
        .filter(F.col("problem").isNotNull())
    )


def stage_row_counts(
    log: DataFrame, candidates: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row with the row count at each pipeline stage and whether cross-validation can run."""
    experiments = parse_samples(
        log.withColumn("has_formable", F.col("formable").isNotNull()), settings
    )
    all_samples = union_by_name(
        [
            experiments.withColumn("is_made", F.lit(True)),
            parse_samples(candidates, settings).select(
                "fault", F.lit(False).alias("is_made")
            ),
        ]
    )
    is_experiment = F.col("is_made")
    is_accepted = F.col("fault").isNull()
    label = F.col("label")
    is_usable = is_experiment & is_accepted
    counts = all_samples.agg(
        F.count_if(is_experiment).alias("n_rows_raw"),
        F.count_if(is_usable).alias("n_rows_ml"),
        F.count_if(is_usable & label.isNotNull()).alias("n_rows_clf"),
        F.count_if(is_usable & (label == 1)).alias("n_positive"),
        F.count_if(is_usable & F.col("has_formable") & label.isNull()).alias(
            "n_bad_label"
        ),
        F.count_if(is_usable & has_all_targets(settings.targets)).alias("n_rows_reg"),
        F.count_if(~is_experiment & is_accepted).alias("n_rows_scored"),
    )
    min_count = F.least(
        "n_positive", F.col("n_rows_clf") - F.col("n_positive"), "n_rows_reg"
    )
    return counts.withColumn("can_train", min_count >= settings.folds)


def summarize_missing_properties(
    log: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each property's missing values in accepted rows, and the rows recovered by excluding it."""
    targets = settings.targets
    was_null = F.struct(*(F.col(name).isNull().alias(name) for name in targets))
    samples = accepted_samples(log.withColumn("was_null", was_null), settings)
    n_missing = reduce(add, (F.col(name).isNull().cast("int") for name in targets))
    n_complete = F.count_if(F.col("n_gaps") == 0)

    def build_coverage_stats(name: str) -> Column:
        n_null = F.count_if(F.col("was_null")[name])
        n_recoverable = F.count_if(F.col(name).isNull() & (F.col("n_gaps") == 1))
        return F.struct(
            F.lit(name).alias("property"),
            F.count(name).alias("n_measured"),
            n_null.alias("n_null"),
            (F.count("*") - F.count(name) - n_null).alias("n_not_finite"),
            n_recoverable.alias("n_only_gap"),
            (n_complete + n_recoverable).alias("n_rows_without"),
        )

    report = F.array(*(build_coverage_stats(name) for name in targets)).alias("report")
    return (
        samples.withColumn("n_gaps", n_missing).agg(report).select(F.inline("report"))
    )
