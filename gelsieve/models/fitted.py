"""Fitted models bundled with the preprocessing needed to score new data."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.ml import Model, classification, regression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gelsieve.concurrency import run_concurrently
from gelsieve.errors import InputError
from gelsieve.functions.score import weighted_score
from gelsieve.models.batch_scoring import Scorer, batch_scorer, with_scores
from gelsieve.models.learners import CLASSIFICATION, REGRESSION
from gelsieve.models.preprocessing import INPUTS_COL, Preprocessing
from gelsieve.operators.frames import codegen_boundary, with_missing_columns
from gelsieve.schema import PREDICTED_LABEL, PROBABILITY, predicted
from gelsieve.settings import DEFAULTS, Settings
from gelsieve.sources import files

MANIFEST = "model.json"

_MLLIB_MODULES = {CLASSIFICATION: classification, REGRESSION: regression}


@dataclass(frozen=True)
class FittedModel:
    """One MLlib model per target, with shared preprocessing. A classifier's target is "label"."""

    name: str
    task: str
    preprocessing: Preprocessing
    by_target: dict[str, Model]

    @property
    def targets(self) -> tuple[str, ...]:
        return tuple(self.by_target)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add predictions to a batch or streaming ML table. Features are resolved by name, in any order."""
        return self.predict_features(self.preprocessing.features.extract(df))

    def predict_features(self, features_df: DataFrame) -> DataFrame:
        """Replace the internal columns from `Features.extract` with the predictions described in `predict_inputs`."""
        scorer = self.scorer(features_df.sparkSession)
        if scorer is None:
            return self.predict_inputs(
                self.preprocessing.with_inputs(codegen_boundary(features_df))
            ).drop(INPUTS_COL)
        output_cols = (
            [predicted(target) for target in self.targets]
            if self.task == REGRESSION
            else [PROBABILITY]
        )
        return with_scores(features_df, self.preprocessing, scorer, output_cols)

    def scorer(self, spark: SparkSession) -> Scorer | None:
        """Return the `batch_scorer` for all targets, with outputs in target order."""
        return batch_scorer(spark, list(self.by_target.values()), self.preprocessing)

    def predict_inputs(self, inputs_df: DataFrame) -> DataFrame:
        """Add predictions to rows that already have their input vector.

        A regressor adds ``pred_<target>`` for each target. A classifier adds
        ``pred_formable_prob``, or ``pred_formable`` if it does not output probabilities.
        """
        if self.task == REGRESSION:
            df = inputs_df.drop(*map(predicted, self.targets))
            for model in self.by_target.values():
                df = model.transform(df)
            return df
        (model,) = self.by_target.values()
        df = model.transform(inputs_df)
        if model.hasParam("probabilityCol"):
            df = df.withColumn(PROBABILITY, vector_to_array(F.col("_probabilities"))[1])
        else:
            df = df.withColumn(PREDICTED_LABEL, F.col("_class").cast("int"))
        return df.drop("_class", "_margins", "_probabilities")

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to a new directory. The manifest is written last and acts as the commit marker."""
        writers = [
            partial(model.save, files.join(model_dir, f"target-{index}"))
            for index, model in enumerate(self.by_target.values())
        ]
        run_concurrently(
            spark, [partial(self.preprocessing.save, spark, model_dir), *writers]
        )
        manifest = {
            "name": self.name,
            "task": self.task,
            "class": type(self.by_target[self.targets[0]]).__name__,
            "features": self.preprocessing.features.names,
            "targets": self.targets,
        }
        files.write_json(spark, files.join(model_dir, MANIFEST), manifest)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str, task: str) -> FittedModel:
        """Load a saved model, validating that it was trained for the given task."""
        if not files.exists(spark, files.join(model_dir, MANIFEST)):
            raise InputError(f"There is no saved model in {model_dir}")
        manifest = files.read_json(spark, files.join(model_dir, MANIFEST))
        if manifest["task"] != task:
            raise InputError(
                f"{model_dir} holds a {manifest['task']} model, not one for {task}"
            )
        model_class = getattr(_MLLIB_MODULES[task], manifest["class"])
        readers = [
            partial(model_class.load, files.join(model_dir, f"target-{index}"))
            for index in range(len(manifest["targets"]))
        ]
        preprocessing, *models = run_concurrently(
            spark, [partial(Preprocessing.load, spark, model_dir), *readers]
        )
        return cls(
            manifest["name"],
            task,
            preprocessing,
            dict(zip(manifest["targets"], models)),
        )


def set_output_columns(model: Model, task: str, target: str) -> Model:
    """Set a newly fitted MLlib model's output columns to the names `FittedModel` expects."""
    if task == REGRESSION:
        return model.setPredictionCol(predicted(target))
    model.setPredictionCol("_class").setRawPredictionCol("_margins")
    return (
        model.setProbabilityCol("_probabilities")
        if model.hasParam("probabilityCol")
        else model
    )


@dataclass(frozen=True)
class ScreeningModel:
    """A gel formability classifier and an optional property regressor, used together to screen candidates."""

    classifier: FittedModel
    regressor: FittedModel | None

    def score(self, df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
        """Add both models' predictions and ``score``. Formability does not contribute to the score."""
        return self.score_properties(self.classifier.predict(df), settings)

    def score_properties(
        self, df: DataFrame, settings: Settings = DEFAULTS
    ) -> DataFrame:
        """Add the predicted properties and ``score``. Untrained targets are null and contribute 0 to the score."""
        trained_targets = () if self.regressor is None else self.regressor.targets
        predictions_df = self.regressor.predict(df) if trained_targets else df
        weights = {
            predicted(n): weight
            for n, weight in settings.weights.items()
            if n in trained_targets
        }
        all_targets_df = with_missing_columns(
            predictions_df, map(predicted, settings.targets), "double"
        )
        return all_targets_df.withColumn("score", weighted_score(weights))

    def save(self, spark: SparkSession, output_dir: str) -> tuple[str, str | None]:
        """Save both models under a new directory and return their paths."""

        def save_model(role: str, model: FittedModel | None) -> str | None:
            if model is None:
                return None
            path = files.join(output_dir, f"best_{role}_{model.name}")
            model.save(spark, path)
            return path

        models_by_role = {"classifier": self.classifier, "regressor": self.regressor}
        return tuple(
            run_concurrently(
                spark, [partial(save_model, *item) for item in models_by_role.items()]
            )
        )

    @classmethod
    def load(
        cls, spark: SparkSession, classifier_dir: str, regressor_dir: str | None
    ) -> ScreeningModel:
        """Load both models from their directories; no training data is needed."""
        readers = [
            lambda: FittedModel.load(spark, classifier_dir, CLASSIFICATION),
            lambda: (
                FittedModel.load(spark, regressor_dir, REGRESSION)
                if regressor_dir
                else None
            ),
        ]
        return cls(*run_concurrently(spark, readers))
