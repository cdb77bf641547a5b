"""Seeded row and feature sampling for tree training.

These helpers use the same Spark samplers as MLlib, so a seed selects the same rows and features regardless of how
a model is fitted. The JVM samplers are called directly because PySpark's use different random number generators.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def threshold_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the rows whose quantiles become the split thresholds for numeric features."""
    if fraction >= 1:
        return df
    spark = df.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def boosting_sample_mask(n_rounds: int, rate: float, seed: int) -> Column:
    """Return an array with one flag per boosting round: 1 if the row is in that round's subsample, else 0."""
    return F.array(
        *(F.rand(seed + 1 + round_no) < rate for round_no in range(n_rounds))
    ).cast("array<tinyint>")


def bootstrap(df: DataFrame, n_trees: int, seed: int) -> DataFrame:
    """Return one row per bootstrap draw: ``part`` is the partition ID; ``slot`` encodes the row offset and tree."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    slots_df = df.select(F.explode(F.array_repeat(F.lit(0), n_trees))).select(
        "*", F.monotonically_increasing_id()
    )
    encoders = jvm.org.apache.spark.sql.Encoders
    pair_rdd = getattr(slots_df._jdf, "as")(
        encoders.tuple(encoders.INT(), encoders.LONG())
    ).javaRDD()
    sampled_rdd = jvm.org.apache.spark.api.java.JavaPairRDD.fromJavaRDD(
        pair_rdd
    ).sampleByKey(True, {0: 1.0}, seed + 1)
    ids_df = DataFrame(
        spark._jsparkSession.createDataset(
            sampled_rdd.values().rdd(), encoders.LONG()
        ).toDF(),
        spark,
    )
    return ids_df.selectExpr("int(value >> 33) AS part", f"value & {2**33 - 1} AS slot")


class FeatureSubsets:
    """An unbounded, seeded sequence of feature subsets. Models with the same seed read the same sequence."""

    def __init__(self, spark: SparkSession, n_features: int, size: int, seed: int):
        jvm, self._size = spark._jvm, size
        self._next_seed = jvm.java.util.Random(seed).nextLong
        self._inputs = jvm.scala.collection.immutable.Range.Exclusive(
            0, n_features, 1
        ).iterator
        self._sample = (
            jvm.org.apache.spark.util.random.SamplingUtils.reservoirSampleAndCount
        )
        self._of_ints = jvm.scala.reflect.ClassTag.Int()
        self._as_text = jvm.java.util.Arrays.toString
        self._drawn: list[np.ndarray] = []
        self._lock = threading.Lock()

    def between(self, start: int, end: int) -> np.ndarray:
        with self._lock:
            while len(self._drawn) < end:
                subset = self._sample(
                    self._inputs(), self._size, self._next_seed(), self._of_ints
                )._1()
                self._drawn.append(
                    np.array(json.loads(self._as_text(subset)), np.int32)
                )
            return np.array(self._drawn[start:end])


def tree_processing_order(spark: SparkSession, tree_ids: Iterable[int]) -> list[int]:
    """Return the order in which trees that were split at one level draw their feature subsets at the next."""
    tree_ids = sorted(tree_ids)
    if len(tree_ids) < 2:
        return tree_ids
    scala_key_order = (
        spark._jvm.PythonUtils.toScalaMap(dict.fromkeys(tree_ids, 0))
        .keysIterator()
        .mkString(",")
    )
    return [int(tree_id) for tree_id in reversed(scala_key_order.split(","))]
