"""Data quality queries that report input errors and their impact on training and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gelsieve.operators import quality
from gelsieve.operators.frames import union_by_name
from gelsieve.operators.samples import rejected_samples
from gelsieve.queries.folder import DataFolder
from gelsieve.queries.sql import (
    WITH_SAMPLES,
    expand_template,
    number,
    unpivot_sql,
    string_literals,
)
from gelsieve.schema import (
    FAULTS,
    LIBRARY_KINDS,
    MATERIALS,
    PROCESS_SETTINGS,
    PROPERTY_NAMES,
    REQUIRED_SAMPLE_COLUMNS,
    Material,
)
from gelsieve.sources.outputs import publish_table
from gelsieve.sources.scratch import create_scratch_dir
from gelsieve.sources.tables import read_table

TYPED_COLUMNS = (*LIBRARY_KINDS, *PROCESS_SETTINGS, "formable")


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write log and candidate rows that cannot be enriched to a quarantine table and return them."""
    rejected = union_by_name(
        rejected_samples(read_table(spark, data_dir, table_name)).withColumn(
            "origin", F.lit(table_name)
        )
        for table_name in ("experiments", "candidates")
    )
    quarantined = publish_table(rejected, create_scratch_dir(spark, "quarantine"))
    return quarantined.select(
        "origin", "row_id", "source_file", "fault", *REQUIRED_SAMPLE_COLUMNS
    )


REJECTED_ROWS_SQL = WITH_SAMPLES + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS origin, row_id, raw.source_file, fault,
           {expand_template("raw.@", REQUIRED_SAMPLE_COLUMNS)}
    FROM {table} raw JOIN {validated_cte} USING (row_id) WHERE fault IS NOT NULL"""
    for table, validated_cte in (
        ("experiments", "log_rows"),
        ("candidates", "candidate_rows"),
    )
)


def validate_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation error counts per log source file, with the first row that would fail a strict run."""
    return quality.validate_files(read_table(spark, data_dir, "experiments"))


VALIDATE_SOURCE_FILES_SQL = f"""{WITH_SAMPLES}
    SELECT source_file, count(*) AS n_rows, count(*) FILTER (fault IS NULL) AS n_accepted,
           {expand_template("count(*) FILTER (fault = '@') AS n_@", FAULTS)},
           coalesce(min(fault) FILTER (fault <> 'bad_key'), 'ok') AS verdict,
           first(row_id ORDER BY fault, row_id) FILTER (fault <> 'bad_key') AS first_bad_row_id
    FROM log_rows GROUP BY source_file"""


def numeric_cell_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each manually entered log column, counting cells that cannot be parsed as numbers."""
    return quality.profile_numeric_cells(
        read_table(spark, data_dir, "experiments"), TYPED_COLUMNS
    )


NUMERIC_CELL_REPORT_SQL = f"""
    WITH cells AS (
        SELECT row_id, name, value, {number("value")} AS parsed
        FROM ({unpivot_sql("experiments", TYPED_COLUMNS, "VARCHAR")}))
    SELECT wanted AS column_name, count(row_id) - count(value) AS n_null, count(parsed) AS n_numbers,
           count(value) - count(parsed) AS n_unreadable,
           min(parsed) AS min_value, max(parsed) AS max_value,
           (SELECT value FROM cells WHERE name = wanted AND value IS NOT NULL AND parsed IS NULL
            GROUP BY value ORDER BY count(*) DESC, value LIMIT 1) AS top_unreadable
    FROM (SELECT unnest([{string_literals(TYPED_COLUMNS)}]) AS wanted) LEFT JOIN cells ON name = wanted
    GROUP BY wanted"""


def unknown_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing or incomplete library entries with the number of samples that reference each."""
    data = DataFolder(spark, data_dir)
    return quality.materials_without_distances(
        data.experiments, data.candidates, data.libraries
    )


def _unknown_materials_sql(material: Material) -> str:
    prefix = material.prefix
    return f"""
    SELECT '{material.kind}' AS kind, {prefix}_id AS material_id,
           if(library.{prefix}_id IS NULL, 'unlisted', 'no_coordinates') AS problem,
           count(*) FILTER (is_made) AS n_experiments, count(*) FILTER (NOT is_made) AS n_candidates,
           count(DISTINCT source_file) FILTER (is_made) AS n_files
    FROM (SELECT {prefix}_id, source_file, true AS is_made FROM made
          UNION ALL SELECT {prefix}_id, source_file, false FROM proposed)
    LEFT JOIN {prefix}_library library USING ({prefix}_id)
    WHERE {expand_template("@ IS NULL", material.coordinates, " OR ")} GROUP BY ALL"""


UNKNOWN_MATERIALS_SQL = WITH_SAMPLES + " UNION ALL ".join(
    map(_unknown_materials_sql, MATERIALS)
)


def training_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's training and scoring rows, and check whether there are enough to train."""
    data = DataFolder(spark, data_dir)
    return quality.stage_row_counts(data.table("experiments"), data.table("candidates"))


TRAINING_ROW_COUNTS_SQL = f"""{WITH_SAMPLES}
    SELECT (SELECT count(*) FROM experiments) AS n_rows_raw, count(*) AS n_rows_ml,
           count(label) AS n_rows_clf, count(*) FILTER (label = 1) AS n_positive,
           count(formable) - count(label) AS n_bad_label, count(score) AS n_rows_reg,
           (SELECT count(*) FROM proposed) AS n_rows_scored,
           least(n_positive, n_rows_clf - n_positive, n_rows_reg) >= 5 AS can_train
    FROM made"""


def property_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per property and the rows excluded from regression by that property alone."""
    return quality.summarize_missing_properties(
        read_table(spark, data_dir, "experiments")
    )


_COVERAGE_SQL = """
    SELECT '@' AS property, count(gaps.@) AS n_measured, count(*) - count(raw.@) AS n_null,
           count(raw.@) - count(gaps.@) AS n_not_finite,
           count(*) FILTER (gaps.@ IS NULL AND n_gaps = 1) AS n_only_gap,
           count(score) + n_only_gap AS n_rows_without
    FROM gaps JOIN experiments raw USING (row_id)"""

PROPERTY_COVERAGE_SQL = f"""{WITH_SAMPLES},
    gaps AS (SELECT *, {expand_template("(@ IS NULL)::INT", PROPERTY_NAMES, " + ")} AS n_gaps FROM made)
    {expand_template(_COVERAGE_SQL, PROPERTY_NAMES, " UNION ALL ")}"""
