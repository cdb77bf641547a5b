"""Model diagnostics: backtesting, boosting curves and feature coverage of new candidates."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gelsieve.concurrency import run_concurrently
from gelsieve.functions.dates import half_year_start
from gelsieve.functions.statistics import class_counts, softplus
from gelsieve.models.batch_scoring import extract_trees, with_scores
from gelsieve.models.features import STANDARD_FEATURES, Features
from gelsieve.models.learners import Learner
from gelsieve.models.scorers import log_odds_by_round
from gelsieve.models.training import Split, classification_examples, make_splits
from gelsieve.models.vocabulary import fit_vocabularies, slot_column
from gelsieve.operators.frames import create_local_dataframe
from gelsieve.operators.metrics import (
    auc_from_counts,
    classification_metrics,
    score_counts,
)
from gelsieve.schema import PROBABILITY
from gelsieve.settings import Settings
from gelsieve.sources.scratch import checkpointed


def backtest(df: DataFrame, learner: Learner, settings: Settings) -> DataFrame:
    """Evaluate a classifier on each half-year after training it on all earlier samples.

    A half-year is skipped unless the earlier samples contain both labels.
    """
    period = F.col("period_start")
    dated_df = df.withColumn("period_start", half_year_start(F.col("made_at")))
    examples = classification_examples(
        dated_df.filter(period.isNotNull()), kept=["period_start"]
    ).stored()
    period_starts, positives, negatives = [], 0, 0
    for row in sorted(examples.rows.groupBy(period).agg(*class_counts()).collect()):
        if positives and negatives:
            period_starts.append(row.period_start)
        positives = positives + row.n_positive
        negatives = negatives + row.n_negative

    def evaluate(start: date, split: Split) -> tuple:
        predictions_df = split.predictions(split.fit(learner), period == start)
        counts_df = score_counts(predictions_df, ["period_start"], PROBABILITY)
        metrics = classification_metrics(counts_df, ["period_start"]).first()
        n_test = metrics.n_positive + metrics.n_negative
        return (
            start,
            split.n_rows,
            n_test,
            metrics.n_positive,
            metrics.auc,
            metrics.accuracy,
        )

    rows = []
    if period_starts:
        splits = make_splits(
            examples, [period < start for start in period_starts], settings
        )
        evaluations = [
            partial(evaluate, start, split)
            for start, split in zip(period_starts, splits)
        ]
        rows = run_concurrently(df.sparkSession, evaluations, splits[-1].parallel_fits)
    schema = (
        "period_start date, n_train bigint, n_test bigint, n_positive bigint, auc double, "
        "accuracy double"
    )
    return create_local_dataframe(df.sparkSession, rows, schema)


def boosting_curve(
    df: DataFrame, learner: Learner, n_rounds: int, held_out: Column, settings: Settings
) -> DataFrame:
    """Compute the log loss and held-out AUC of a boosted classifier after each boosting round.

    The model is fitted once, and a single pass over the rows computes the staged predictions for all rounds.
    """
    curve_settings = replace(
        settings, learner_sizes={learner.name: {"trees": n_rounds}}
    )
    (split,) = make_splits(
        classification_examples(df).stored(), [~held_out], curve_settings
    )
    fitted = split.fit(learner)
    (ensemble,) = fitted.by_target.values()

    trees = extract_trees(df.sparkSession, ensemble, fitted.preprocessing)
    log_odds_cols = [f"after_tree_{index}" for index in range(len(trees))]
    examples_df = split.examples.rows.withColumn("held_out", held_out)
    scored_df = with_scores(
        examples_df,
        fitted.preprocessing,
        partial(log_odds_by_round, trees),
        log_odds_cols,
    )
    staged_scores = F.posexplode(F.array(*log_odds_cols)).alias("tree", "score")
    counts_df = checkpointed(
        score_counts(
            scored_df.select("label", "held_out", staged_scores), ["tree", "held_out"]
        )
    )

    positives = F.col("n_positive")
    negatives = F.col("n_negative")
    score = F.col("score")

    def count_samples(condition: Column) -> Column:
        return F.sum(F.when(condition, positives + negatives).otherwise(0))

    def mean_log_loss(condition: Column) -> Column:
        total = F.sum(
            F.when(
                condition, positives * softplus(-score) + negatives * softplus(score)
            )
        )
        return F.try_divide(total, count_samples(condition))

    is_test = F.col("held_out")
    losses_df = counts_df.groupBy("tree").agg(
        count_samples(~is_test).alias("n_train"),
        count_samples(is_test).alias("n_test"),
        mean_log_loss(~is_test).alias("train_loss"),
        mean_log_loss(is_test).alias("test_loss"),
    )
    auc_df = auc_from_counts(counts_df.filter(is_test).drop("held_out"), ["tree"])
    return losses_df.join(auc_df, "tree", "left").select(
        (F.col("tree") + 1).alias("round_no"),
        *losses_df.columns[1:],
        F.col("auc").alias("test_auc"),
    )


def feature_coverage(
    candidates_df: DataFrame,
    train_df: DataFrame,
    features: Features = STANDARD_FEATURES,
) -> DataFrame:
    """Add columns listing each candidate's features that are missing, outside the training range or unseen."""
    numeric_cols = features.number_columns
    categorical_cols = features.category_columns
    train_features_df = checkpointed(
        features.extract(train_df).select(*features.columns)
    )
    ranges, (vocabulary,) = run_concurrently(
        train_features_df.sparkSession,
        [
            train_features_df.agg(
                *(F.array(F.min(c), F.max(c)) for c in numeric_cols.values())
            ).first,
            partial(
                fit_vocabularies,
                train_features_df,
                list(categorical_cols.values()),
                [F.lit(True)],
            ),
        ],
    )

    def is_out_of_range(
        column: str, min_value: float | None, max_value: float | None
    ) -> Column:
        value = F.col(column)
        return (
            value.isNotNull()
            if min_value is None
            else ~value.between(min_value, max_value)
        )

    def is_unseen(column: str) -> Column:
        return F.col(column).isNotNull() & ~vocabulary.is_known(column)

    def filter_names(conditions: Iterable[tuple[str, Column]]) -> Column:
        sorted_conditions = sorted(conditions, key=lambda entry: entry[0])
        return F.array_compact(
            F.array(*(F.when(condition, name) for name, condition in sorted_conditions))
        )

    issue_cols = {
        "missing_features": filter_names(
            (n, F.isnull(c)) for n, c in (numeric_cols | categorical_cols).items()
        ),
        "out_of_range": filter_names(
            (name, is_out_of_range(column, *bounds))
            for (name, column), bounds in zip(numeric_cols.items(), ranges)
        ),
        "unseen_features": filter_names(
            (n, is_unseen(c)) for n, c in categorical_cols.items()
        ),
    }
    return (
        vocabulary.with_slots(features.extract(candidates_df))
        .withColumns(issue_cols)
        .withColumn("is_covered", F.size(F.concat(*issue_cols)) == 0)
        .drop(*features.columns, *map(slot_column, categorical_cols.values()))
    )
