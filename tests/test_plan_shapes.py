"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from gelsieve.operators.formulations import compute_replicate_stats
from gelsieve.operators.frames import lookup_join
from gelsieve.operators.samples import enrich, ml_table
from gelsieve.queries import ranking
from gelsieve.schema import PROPERTY_NAMES
from tests.comparing import collect_sorted_tuples


def capture_query_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def test_enrichment_avoids_shuffles_and_python_udfs(small, libraries):
    plan = capture_query_plan(enrich(small.table("experiments"), libraries))
    assert plan.count("BroadcastHashJoin") == 3
    assert not re.search(r"Exchange \w+partitioning|Python|Arrow|smiles", plan)


def test_libraries_are_not_broadcast_above_threshold(small, libraries, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100"})
    assert "Broadcast" not in capture_query_plan(
        enrich(small.table("experiments"), libraries)
    )


def test_scans_prune_unused_columns(small):
    plan = capture_query_plan(small.experiments.select("formulation_id"), "formatted")
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    assert scanned_columns == ["monomer", "polymer", "solvent", "ratio", "solids"]


def test_widest_table_codegen_stays_under_jit_method_size_limit(
    small, libraries, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    generated_code = capture_query_plan(
        ml_table(small.experiments, libraries), "codegen"
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8_000


def test_top_n_applies_partial_limit_before_shuffle(spark, small_data):
    plan = capture_query_plan(ranking.rank_by_target_subset(spark, small_data))
    assert re.search(r"WindowGroupLimit .* 50, Partial", plan)


def test_replicates_are_aggregated_before_exploding_by_property(spark):
    property_exprs = (f"double(nullif(id, 4)) AS {name}" for name in PROPERTY_NAMES)
    stats_df = compute_replicate_stats(
        spark.range(7).selectExpr("string(id % 4) AS formulation_key", *property_exprs)
    )
    plan = capture_query_plan(stats_df)
    assert "Generate" not in plan[plan.index("collect_list") :]
    assert collect_sorted_tuples(stats_df.filter("property = 'vth'")) == [
        ("1", "vth", 2, 3, 3, 2, 1, 5),
        ("2", "vth", 2, 4, 4, 2, 2, 6),
    ]


def test_skew_join_applies_between_aggregations_on_join_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, 1 + id % 500) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = spark.range(1_000).groupBy((F.col("id") % 501).alias("key")).count()
    totals_df = (
        lookup_join(skewed_df, lookup_df, "key")
        .groupBy("key")
        .agg(F.sum("count"), F.max("payload"))
    )
    assert dict(row[:2] for row in totals_df.collect())[0] == 40_000
    assert "skew=true" in capture_query_plan(totals_df)


def test_lookup_join_keeps_null_keys_and_matches_int_to_long(spark):
    df = spark.range(3).selectExpr("int(nullif(id, 0)) AS key")
    lookup_df = spark.range(2).selectExpr("id AS key", "'found' AS value")
    assert collect_sorted_tuples(lookup_join(df, lookup_df, "key")) == [
        (None, None),
        (1, "found"),
        (2, None),
    ]
