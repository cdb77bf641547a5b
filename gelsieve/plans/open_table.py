"""Train a classifier on features inferred from the log schema, and score candidates that may lack some."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gelsieve.functions.cells import to_number
from gelsieve.functions.literals import text_array
from gelsieve.models.features import table_features
from gelsieve.models.fitted import FittedModel
from gelsieve.models.learners import CLASSIFICATION, Learner
from gelsieve.models.training import (
    ROW_ID,
    SHEET_ROW,
    fit_model,
    classification_examples,
)
from gelsieve.operators.extras import (
    EXTRA_CELLS,
    infer_extra_column_types,
    assign_unique_headers,
    with_extra_columns,
)
from gelsieve.operators.libraries import Libraries
from gelsieve.operators.samples import accepted_samples, ml_table
from gelsieve.operators.sheets import Sheets
from gelsieve.plans.enrichment import publish_rejected_sheets
from gelsieve.schema import METADATA_COLUMNS, SAMPLE_KINDS, STRUCTURE_SUFFIX
from gelsieve.settings import DEFAULTS, Settings
from gelsieve.sources import files, outputs
from gelsieve.sources.scratch import staged

CLASSIFIER = "classifier"


def train_classifier(
    ml_df: DataFrame,
    learner: Learner,
    output_dir: str,
    settings: Settings = DEFAULTS,
    row_key: tuple[str, ...] = ROW_ID,
) -> str:
    """Fit the given classifier on all labelled rows of an ML table, save it and return its directory."""
    model = fit_model(
        classification_examples(ml_df, table_features(ml_df, settings), row_key),
        learner,
        settings,
    )
    with outputs.new_version(
        ml_df.sparkSession, files.join(output_dir, CLASSIFIER)
    ) as model_dir:
        model.save(ml_df.sparkSession, model_dir)
    return model_dir


def screen_open_sheets(
    sheet_rows_df: DataFrame,
    libraries: Libraries,
    learner: Learner,
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Union the log sheets into one wide table, train a classifier on it and score the candidate rows.

    Each output row lists the extra sheet columns used as features in ``numeric_extras`` and ``categorical_extras``.
    """
    sheets = Sheets(sheet_rows_df, settings, SAMPLE_KINDS)
    publish_rejected_sheets(sheets.refused(), output_dir, settings)
    log_df, candidates_df = (
        ml_table(
            accepted_samples(sheets.samples([kind]), settings), libraries, settings
        )
        for kind in SAMPLE_KINDS
    )
    log_df = staged(log_df, "stacked-log")
    is_numeric = infer_extra_column_types(log_df.select(F.inline(EXTRA_CELLS)))
    headers = assign_unique_headers(is_numeric, (*log_df.columns, *METADATA_COLUMNS))
    numeric_columns = {
        header: to_number(header)
        for name, header in headers.items()
        if is_numeric[name]
    }
    wide_log_df = (
        with_extra_columns(log_df, headers)
        .drop(EXTRA_CELLS)
        .withColumns(numeric_columns)
    )

    # Match on the original name: a header renamed to avoid a collision has a number after the suffix.
    structure_columns = (
        header for name, header in headers.items() if name.endswith(STRUCTURE_SUFFIX)
    )
    open_table_settings = replace(
        settings,
        open_table=True,
        excluded_features=(*settings.excluded_features, *structure_columns),
    )
    model_dir = train_classifier(
        wide_log_df, learner, output_dir, open_table_settings, SHEET_ROW
    )

    model = FittedModel.load(sheet_rows_df.sparkSession, model_dir, CLASSIFICATION)
    features = model.preprocessing.features
    feature_list_columns = {
        f"{kind}_extras": F.expr(
            text_array(
                name for name, header in headers.items() if header in feature_names
            )
        )
        for kind, feature_names in (
            ("numeric", set(features.numeric)),
            ("categorical", set(features.categorical)),
        )
    }
    return model.predict(
        with_extra_columns(candidates_df, headers).drop(EXTRA_CELLS)
    ).withColumns(feature_list_columns)
