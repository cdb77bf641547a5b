"""Queries that expose training sets, fold assignments and preprocessing steps as DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gelsieve.models.diagnostics import feature_coverage
from gelsieve.models.features import STANDARD_FEATURES, Features
from gelsieve.models.preprocessing import (
    Preprocessing,
    filled_numbers,
    fit_numbers,
    fit_preprocessing,
    standardised_numbers,
)
from gelsieve.models.profiles import feature_profile
from gelsieve.models.terms import term_factors
from gelsieve.models.vocabulary import fit_vocabularies
from gelsieve.operators.folds import (
    balanced_class_weight,
    count_by_label,
    fixed_fold,
    with_shuffled_fold,
)
from gelsieve.operators.frames import create_local_dataframe
from gelsieve.operators.samples import complete, labelled
from gelsieve.operators.sketches import approx_medians
from gelsieve.queries.folder import DataFolder
from gelsieve.queries.sql import (
    WITH_FEATURES,
    WITH_SAMPLES,
    expand_template,
    unpivot_sql,
    string_literals,
)
from gelsieve.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES, PROPERTY_NAMES
from gelsieve.settings import DEFAULTS
from gelsieve.sources.scratch import create_scratch_dir

_FEATURES_SQL = f"{expand_template('@::DOUBLE AS @', NUMERIC_FEATURES)}, {expand_template('@', CATEGORICAL_FEATURES)}"


def _feature_columns() -> list[Column | str]:
    return [
        *(F.col(name).cast("double") for name in NUMERIC_FEATURES),
        *CATEGORICAL_FEATURES,
    ]


def _features_or_null(
    feature_exprs: Mapping[str, Column], names: Iterable[str], data_type: str
) -> list[Column]:
    """Return a typed column per feature, using null for features dropped by preprocessing."""
    return [
        feature_exprs.get(name, F.lit(None)).cast(data_type).alias(name)
        for name in names
    ]


def _null_count(names: Iterable[str]) -> Column:
    return reduce(add, (F.isnull(name).cast("int") for name in names), F.lit(0)).alias(
        "n_filled"
    )


def classifier_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled samples with their raw features and balanced class weights."""
    data = DataFolder(spark, data_dir)
    weight = balanced_class_weight(count_by_label(labelled(data.experiments))).alias(
        "class_weight"
    )
    return labelled(data.experiment_table).select(
        "row_id", "label", weight, *_feature_columns()
    )


CLASSIFIER_TRAINING_SET_SQL = f"""{WITH_SAMPLES}
    SELECT row_id, label,
           count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label))
               AS class_weight,
           {_FEATURES_SQL}
    FROM labelled"""


def regressor_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fully measured samples with their raw features and target properties."""
    train_df = complete(DataFolder(spark, data_dir).experiment_table)
    return train_df.select("row_id", *_feature_columns(), *PROPERTY_NAMES)


REGRESSOR_TRAINING_SET_SQL = f"""{WITH_SAMPLES}
    SELECT row_id, {_FEATURES_SQL}, {expand_template("@", PROPERTY_NAMES)}
    FROM made_table WHERE score IS NOT NULL"""


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric features in all samples with the medians of the labelled samples."""
    experiments_df = DataFolder(spark, data_dir).experiment_table
    (numeric_stats,) = fit_numbers(
        labelled(experiments_df), NUMERIC_FEATURES, [F.lit(True)]
    )
    imputed_columns = _features_or_null(
        filled_numbers(numeric_stats), NUMERIC_FEATURES, "double"
    )
    return experiments_df.select("row_id", *imputed_columns, _null_count(numeric_stats))


def _imputed_sql(names: tuple[str, ...], data_type: str, fill_table: str) -> str:
    columns = expand_template(
        "max(coalesce(value, fill)) FILTER (name = '@' AND fill IS NOT NULL) AS @",
        names,
    )
    return f"""{WITH_FEATURES}
    SELECT row_id, {columns}, count(fill) FILTER (value IS NULL)::INT AS n_filled
    FROM (SELECT row_id, name, value FROM ({unpivot_sql("made_table", names, data_type)}))
    LEFT JOIN {fill_table} USING (name) GROUP BY row_id"""


IMPUTE_MEDIAN_SQL = _imputed_sql(NUMERIC_FEATURES, "DOUBLE", "medians")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categorical features in all samples with the modes of the labelled samples."""
    experiments_df = DataFolder(spark, data_dir).experiment_table
    (vocabulary,) = fit_vocabularies(
        labelled(experiments_df), CATEGORICAL_FEATURES, [F.lit(True)]
    )
    imputed_columns = _features_or_null(
        vocabulary.filled(), CATEGORICAL_FEATURES, "string"
    )
    return experiments_df.select(
        "row_id", *imputed_columns, _null_count(vocabulary.columns)
    )


IMPUTE_MODE_SQL = _imputed_sql(CATEGORICAL_FEATURES, "VARCHAR", "modes")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the labelled samples' numeric features and scale them to zero mean and unit variance."""
    train_df = labelled(DataFolder(spark, data_dir).experiment_table)
    (numeric_stats,) = fit_numbers(train_df, NUMERIC_FEATURES, [F.lit(True)])
    scaled_columns = _features_or_null(
        standardised_numbers(numeric_stats), NUMERIC_FEATURES, "double"
    )
    return train_df.select("row_id", *scaled_columns)


STANDARD_SCALE_SQL = f"""{WITH_FEATURES}
    SELECT row_id, {expand_template("max((value - centre) / spread) FILTER (name = '@') AS @", NUMERIC_FEATURES)}
    FROM filled_numbers JOIN scales USING (name) GROUP BY row_id"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's active one-hot indices, using a vocabulary fitted on the labelled samples."""
    data = DataFolder(spark, data_dir)
    train_df = labelled(data.experiment_table)
    (vocabulary,) = fit_vocabularies(train_df, CATEGORICAL_FEATURES, [F.lit(True)])
    return vocabulary.with_slots(
        data.candidate_table.withColumns(vocabulary.filled())
    ).select(
        "row_id",
        F.lit(vocabulary.size).alias("n_indicators"),
        vocabulary.hot_positions().alias("hot_positions"),
    )


ONE_HOT_ENCODE_SQL = f"""{WITH_FEATURES}
    SELECT row_id, (SELECT count(*)::INT FROM categories) AS n_indicators, hot AS hot_positions
    FROM candidate_indicators"""


def poly2_term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fitted scaling statistics for each term in the logistic model's degree-2 polynomial expansion."""
    features = Features(categorical=())
    preprocessor = fit_preprocessing(
        labelled(DataFolder(spark, data_dir).experiment_table), features, 2
    )
    names = [
        name
        for name, column in features.number_columns.items()
        if column in preprocessor.numbers
    ]
    terms = zip(
        term_factors(names),
        preprocessor.terms.means,
        preprocessor.terms.stds,
        preprocessor.terms.divisors,
    )
    return create_local_dataframe(
        spark,
        [(index, *factors, *stats) for index, (factors, *stats) in enumerate(terms)],
        "term_no int, first_factor string, second_factor string, term_mean double, "
        "term_std double, divisor double",
    )


def _terms_sql(imputed_table: str) -> str:
    return f"""
        SELECT row_id, [0, place] AS term, name AS first_factor, NULL AS second_factor, value
        FROM {imputed_table}
        UNION ALL
        SELECT x.row_id, [1, x.place, y.place], x.name, y.name, x.value * y.value
        FROM {imputed_table} x JOIN {imputed_table} y ON x.row_id = y.row_id AND x.place <= y.place"""


_WITH_TERMS = f"""{WITH_FEATURES},
    term_stats AS (
        SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS term_no,
               first_factor, second_factor, avg(value) AS term_mean,
               if(min(value) = max(value), 0, stddev_pop(value)) AS term_std,
               if(term_std = 0, 1, term_std) AS divisor
        FROM ({_terms_sql("filled_numbers")}) GROUP BY term, first_factor, second_factor),
    candidate_numbers AS (
        SELECT row_id, name, place, coalesce(value, fill) AS value
        FROM ({unpivot_sql("proposed_table", NUMERIC_FEATURES)}) JOIN medians USING (name))"""

POLY2_TERM_STATS_SQL = f"{_WITH_TERMS} SELECT * EXCLUDE (term) FROM term_stats"


def preprocess_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate feature vectors for the tree models, using a saved and reloaded preprocessor."""
    data = DataFolder(spark, data_dir)
    model_dir = create_scratch_dir(spark, "preprocessing")
    fit_preprocessing(labelled(data.experiment_table)).save(spark, model_dir)
    preprocessor = Preprocessing.load(spark, model_dir)
    return preprocessor.describe(
        preprocessor.features.extract(data.candidate_table), "row_id"
    )


def _vectors_sql(values_sql: str, output_column: str) -> str:
    return f"""{_WITH_TERMS}, vectors AS ({values_sql})
    SELECT row_id, (len(entries) + (SELECT count(*) FROM categories))::INT AS vector_size,
           entries AS {output_column},
           list_transform(hot, lambda position: position + len(entries)::INT) AS hot_positions
    FROM vectors JOIN candidate_indicators USING (row_id)"""


PREPROCESS_CANDIDATES_SQL = _vectors_sql(
    """SELECT row_id, list((value - centre) / spread ORDER BY place) AS entries
       FROM candidate_numbers JOIN scales USING (name) GROUP BY row_id""",
    "numeric_values",
)


def preprocess_poly_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate feature vectors with the polynomial expansion used by the logistic model."""
    data = DataFolder(spark, data_dir)
    preprocessor = fit_preprocessing(labelled(data.experiment_table), degree=2)
    vectors_df = preprocessor.describe(
        preprocessor.features.extract(data.candidate_table), "row_id"
    )
    return vectors_df.withColumnRenamed("numeric_values", "term_values")


PREPROCESS_POLY_CANDIDATES_SQL = _vectors_sql(
    f"""SELECT row_id, list(value / divisor ORDER BY term_no) AS entries
        FROM ({_terms_sql("candidate_numbers")}) JOIN term_stats USING (term) GROUP BY row_id""",
    "term_values",
)


def fold_preprocess_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature preprocessing statistics with each fixed fold held out in turn."""
    train_df = labelled(DataFolder(spark, data_dir).experiment_table)
    train_filters = [fixed_fold() != fold for fold in range(DEFAULTS.folds)]
    return feature_profile(train_df, STANDARD_FEATURES, train_filters).select(
        F.col("subset").alias("fold"),
        "feature",
        F.col("n_rows").alias("n_train"),
        "n_missing",
        F.col("median").alias("fill_number"),
        F.col("mean").alias("filled_mean"),
        F.col("std").alias("filled_std"),
        F.col("mode").alias("fill_text"),
        "n_categories",
    )


def _fold_rows_sql(names: Iterable[str], values_table: str) -> str:
    return f"""
        SELECT fold, feature, row_id, value
        FROM (SELECT unnest(range(5))::INT AS fold, feature
              FROM (SELECT unnest([{string_literals(names)}]) AS feature))
        LEFT JOIN {values_table} ON name = feature AND (row_id % 5 + 5) % 5 <> fold"""


FOLD_PREPROCESS_STATS_SQL = f"""{WITH_FEATURES},
    fold_numbers AS (
        SELECT *, median(value) OVER (PARTITION BY fold, feature) AS fill,
               coalesce(value, fill) AS filled
        FROM ({_fold_rows_sql(NUMERIC_FEATURES, "training_numbers")})),
    fold_texts AS (
        SELECT *, count(value) OVER (PARTITION BY fold, feature, value) AS n
        FROM ({_fold_rows_sql(CATEGORICAL_FEATURES, "training_texts")}))
    SELECT fold, feature, count(row_id) AS n_train, count(row_id) - count(value) AS n_missing,
           max(fill) AS fill_number, avg(filled) AS filled_mean,
           if(min(filled) = max(filled), 0, stddev_pop(filled)) AS filled_std
    FROM fold_numbers GROUP BY ALL
    UNION ALL BY NAME
    SELECT fold, feature, count(row_id) AS n_train, count(row_id) - count(value) AS n_missing,
           first(value ORDER BY n DESC, value) AS fill_text, count(DISTINCT value) AS n_categories
    FROM fold_texts GROUP BY ALL"""


def candidate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each candidate's features that are missing, outside the training range or unseen in training."""
    data = DataFolder(spark, data_dir)
    return feature_coverage(
        data.candidate_table, labelled(data.experiment_table)
    ).select(
        "row_id", "missing_features", "out_of_range", "unseen_features", "is_covered"
    )


CANDIDATE_COVERAGE_SQL = f"""{WITH_FEATURES},
    findings AS (
        SELECT row_id, name, CASE WHEN value IS NULL THEN 'missing_features'
                                  WHEN value BETWEEN low AND high THEN NULL
                                  ELSE 'out_of_range' END AS finding
        FROM ({unpivot_sql("proposed_table", NUMERIC_FEATURES)}) LEFT JOIN (
            SELECT name, min(value) AS low, max(value) AS high FROM training_numbers GROUP BY name)
        USING (name)
        UNION ALL
        SELECT row_id, name, CASE WHEN value IS NULL THEN 'missing_features'
                                  WHEN position IS NULL THEN 'unseen_features' END
        FROM ({unpivot_sql("proposed_table", CATEGORICAL_FEATURES, "VARCHAR")})
        LEFT JOIN categories USING (name, value))
    SELECT row_id,
           {expand_template("coalesce(list(name ORDER BY name) FILTER (finding = '@'), []) AS @",
                 ("missing_features", "out_of_range", "unseen_features"))},
           count(finding) = 0 AS is_covered
    FROM findings GROUP BY row_id"""


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the labelled samples' feature medians in one pass, within a rank error of 0.1%."""
    train_df = labelled(DataFolder(spark, data_dir).experiment_table)
    return approx_medians(train_df, NUMERIC_FEATURES, rank_error=0.001)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled samples to stratified folds for classifier cross-validation."""
    samples_df = labelled(DataFolder(spark, data_dir).experiments).select(
        "row_id", "label"
    )
    return with_shuffled_fold(samples_df, ["row_id"], strata=["label"])


def shuffled_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign fully measured samples to shuffled folds for regressor cross-validation."""
    samples_df = complete(DataFolder(spark, data_dir).experiments).select(
        "row_id", "formulation_id"
    )
    return with_shuffled_fold(samples_df, ["row_id"])
