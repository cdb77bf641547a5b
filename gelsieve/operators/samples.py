"""Transform manually entered log or candidate rows into enriched samples and the merged ML table.

The transformations use only row-level expressions and lookup joins, so they also support streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gelsieve.errors import BadSettingError
from gelsieve.functions.cells import finite, to_id, to_label, to_number
from gelsieve.functions.formulation import (
    formulation_id,
    formulation_key,
    round_setting,
    sample_rejection_reason,
)
from gelsieve.functions.literals import quoted
from gelsieve.functions.score import has_all_targets, weighted_score
from gelsieve.functions.solubility import pairwise_distances
from gelsieve.operators.frames import (
    explode_records,
    codegen_boundary,
    lookup_join,
    require_columns,
    with_missing_columns,
    with_canonical_names,
    with_columns_evaluated_once,
)
from gelsieve.operators.libraries import Libraries
from gelsieve.schema import (
    DISTANCES,
    LIBRARY_COLUMNS,
    LIBRARY_KINDS,
    MATERIAL_KEYS,
    MATERIALS,
    REQUIRED_SAMPLE_COLUMNS,
    SETTING_FAULTS,
)
from gelsieve.settings import COMPUTED_HEADERS, DEFAULTS, Settings

FAULT_DESCRIPTIONS = {
    "bad_ratio": "a ratio that is not a number",
    "bad_solids": "a solids content that is not a number",
    "solids_range": "a solids content outside 0 to 100 percent",
}


def _with_fault(raw_df: DataFrame, settings: Settings) -> DataFrame:
    """Add the parsed material IDs, ``_ratio``, ``_solids`` and the rejection reason ``fault``."""
    # Accept already enriched input by falling back to its parsed columns in place of the raw ones.
    fallback_columns = {**dict(zip(LIBRARY_KINDS, MATERIAL_KEYS)), "formable": "label"}
    renamed_df = with_canonical_names(
        raw_df, settings.sample_headers() | COMPUTED_HEADERS
    )
    canonical_df = with_canonical_names(renamed_df, fallback_columns)
    require_columns(canonical_df, REQUIRED_SAMPLE_COLUMNS, "sample")
    parsed_columns = {material.key: to_id(material.kind) for material in MATERIALS}
    parsed_columns |= {"_ratio": to_number("ratio"), "_solids": to_number("solids")}
    fault = sample_rejection_reason(MATERIAL_KEYS, "_ratio", "_solids")
    return with_columns_evaluated_once(
        canonical_df.drop(*MATERIAL_KEYS), parsed_columns
    ).withColumn("fault", fault)


def with_formulation(samples_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add rounded process settings, ``formulation_key`` and ``formulation_id`` to parsed samples."""
    rounded_columns = {
        "ratio_r3": round_setting("ratio", settings.ratio_decimals),
        "solids_r2": round_setting("solids", settings.solids_decimals),
    }
    key = formulation_key(
        MATERIAL_KEYS,
        ("ratio_r3", settings.ratio_decimals),
        ("solids_r2", settings.solids_decimals),
    )
    keyed_df = samples_df.withColumns(rounded_columns).withColumn(
        "formulation_key", key
    )
    return with_formulation_id(keyed_df, settings)


def with_formulation_id(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add ``formulation_id`` to rows that have a ``formulation_key``."""
    return df.withColumn(
        "formulation_id", formulation_id("formulation_key", settings.id_digits)
    )


def parse_samples(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse IDs, process settings, labels and properties, and add the formulation and ``fault``.

    No rows are dropped. Columns may use canonical names or sheet headers. Unknown columns pass through.
    """
    optional_columns = ("sample_id", "crosslink_min", "formable", "type_pn")
    validated_df = with_missing_columns(
        _with_fault(raw_df, settings), optional_columns, "string"
    )
    dtypes = dict(validated_df.dtypes)
    numeric_columns = [
        name for name in ("crosslink_min", *settings.targets) if name in dtypes
    ]
    for bool_column in (
        name for name in (*numeric_columns, "formable") if dtypes[name] == "boolean"
    ):
        validated_df = validated_df.withColumn(
            bool_column, F.col(quoted(bool_column)).cast("int")
        )
    parsed_columns = {
        name: (finite if dtypes[name] == "double" else to_number)(name)
        for name in numeric_columns
    }
    parsed_columns |= {
        "ratio": validated_df["_ratio"],
        "solids": validated_df["_solids"],
        "label": to_label("formable"),
    }
    samples_df = validated_df.withColumns(parsed_columns).drop(
        *LIBRARY_KINDS, "formable", "_ratio", "_solids"
    )
    return with_formulation(samples_df, settings)


def accepted_samples(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the parsed rows that pass validation. Duplicates are kept."""
    return parse_samples(raw_df, settings).filter(F.col("fault").isNull()).drop("fault")


def rejected_samples(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the rows that fail validation, with their raw values and the reason in ``fault``."""
    rejected_df = _with_fault(raw_df, settings).filter(F.col("fault").isNotNull())
    return rejected_df.drop(*MATERIAL_KEYS, "_ratio", "_solids")


def require_valid_process_settings(
    raw_df: DataFrame, settings: Settings = DEFAULTS
) -> None:
    """Raise `BadSettingError` if a row with valid material IDs has an invalid ratio or solids content."""
    fault_counts = dict(
        _with_fault(raw_df, settings).groupBy("fault").count().collect()
    )
    for fault in SETTING_FAULTS:
        if fault in fault_counts:
            raise BadSettingError(
                f"{fault}: {fault_counts[fault]} rows have {FAULT_DESCRIPTIONS[fault]}"
            )


def labelled(samples_df: DataFrame) -> DataFrame:
    """Return the samples with a non-null gelation label."""
    return samples_df.filter(F.col("label").isNotNull())


def complete(samples_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the samples that have every target property, regardless of label."""
    return samples_df.filter(has_all_targets(settings.targets))


def with_measured_score(
    samples_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add ``score``, which is null if any property is missing."""
    return samples_df.withColumn("score", weighted_score(settings.weights))


def explode_materials() -> Column:
    """Return a generator column that unpivots the three material IDs to ``kind`` and ``material_id``."""
    return explode_records(
        {"kind": F.lit(m.kind), "material_id": F.col(m.key)} for m in MATERIALS
    )


def with_materials(samples_df: DataFrame, libraries: Libraries) -> DataFrame:
    """Left-join the given libraries, replacing any existing columns of the same name.

    Rows with an unmatched material are kept, with nulls in that library's columns.
    """
    library_columns = [
        name
        for material, library_df in libraries.items()
        for name in library_df.columns
        if name != material.key
    ]
    joined_df = codegen_boundary(samples_df.drop(*library_columns))
    column_order = [quoted(name) for name in (*joined_df.columns, *library_columns)]
    for material, library_df in libraries.items():
        joined_df = lookup_join(joined_df, library_df, material.key)
    return joined_df.selectExpr(*column_order)


def ml_table(
    samples_df: DataFrame, libraries: Libraries, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add all library columns and the three pairwise distances, joining each library once."""
    merged_df = with_materials(samples_df.drop(*DISTANCES), libraries)
    return merged_df.withColumns(pairwise_distances(settings.axis_weights))


def drop_library_columns(ml_df: DataFrame) -> DataFrame:
    """Drop the library columns from an ML table, leaving the enriched samples."""
    return ml_df.drop(*LIBRARY_COLUMNS)


def with_distances(
    samples_df: DataFrame, libraries: Libraries, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add or recompute the three pairwise distances, reading only the libraries' coordinates."""
    coordinates = {
        m: library_df.select(m.key, *m.coordinates)
        for m, library_df in libraries.items()
    }
    return drop_library_columns(ml_table(samples_df, coordinates, settings))


def enrich(
    raw_df: DataFrame, libraries: Libraries, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the accepted rows with their formulation and distances. Enrichment is idempotent."""
    return with_distances(accepted_samples(raw_df, settings), libraries, settings)
