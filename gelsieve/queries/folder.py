"""Access to a data folder's raw, validated and enriched tables."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from gelsieve.concurrency import run_concurrently
from gelsieve.operators.frames import repartition_small_scan
from gelsieve.operators.libraries import Libraries, conform_library
from gelsieve.operators.samples import accepted_samples, ml_table
from gelsieve.schema import MATERIALS, Material
from gelsieve.settings import DEFAULTS, Settings
from gelsieve.sources.tables import read_table


class DataFolder:
    """Lazy views of a folder containing the experiment log, candidates and three material libraries."""

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def library(self, material: Material) -> DataFrame:
        return conform_library(self.table(f"{material.kind}s"), material, self.settings)

    @cached_property
    def libraries(self) -> Libraries:
        readers = [partial(self.library, material) for material in MATERIALS]
        return dict(zip(MATERIALS, run_concurrently(self.spark, readers)))

    @cached_property
    def experiments(self) -> DataFrame:
        """Experiment log rows that pass validation."""
        return accepted_samples(self.table("experiments"), self.settings)

    @cached_property
    def candidates(self) -> DataFrame:
        """Candidate rows that pass validation."""
        return accepted_samples(self.table("candidates"), self.settings)

    @cached_property
    def experiment_table(self) -> DataFrame:
        """The ML feature table for the experiment log."""
        return self._ml_table("experiments")

    @cached_property
    def candidate_table(self) -> DataFrame:
        """The ML feature table for the candidates."""
        return self._ml_table("candidates")

    def _ml_table(self, name: str) -> DataFrame:
        samples_df = accepted_samples(
            repartition_small_scan(self.table(name), "row_id"), self.settings
        )
        return ml_table(samples_df, self.libraries, self.settings)
