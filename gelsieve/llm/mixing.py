"""Mix sources to target weights by Pareto order sampling.

Each source is first replicated in full as many times as fit within its target. The remainder is
sampled without replacement. Each document has an inclusion probability ``p``, proportional to its
preference, and a uniform random number ``u``. Documents are sampled in ascending order of
``odds(u) / odds(p)``. The sample size is measured in words rather than documents, so a source
misses its target by at most half a document.

Sources are never sorted or collected: each rank threshold is found by iterative histogram refinement.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gelsieve.llm.expressions import sanitized_text, with_struct_fields, without
from gelsieve.operators.frames import lookup_join, alias_columns, unique_column_name
from gelsieve.operators.ordering import with_rank
from gelsieve.sources.scratch import (
    create_scratch_dir,
    scratch_scope,
    staged,
    materialize_in,
)

# Three passes with 4,096 bins each resolve about 70 billion distinct ranks per source.
_HISTOGRAM_BINS = 4096
_REFINEMENT_PASSES = 3


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name, using ``default`` for unlisted and null sources."""
    weight_map = F.map_from_arrays(
        F.lit(list(weights)), F.lit([float(value) for value in weights.values()])
    )
    return F.coalesce(
        F.try_element_at(weight_map.cast("map<string, double>"), "source"),
        F.lit(default),
    )


def round_robin_weights(*weights: float) -> Column:
    """Assign the weights round-robin to the sources in code point order, nulls last."""
    return F.lit([float(weight) for weight in weights])[
        (F.col("rank_no") - 1) % len(weights)
    ]


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(sanitized_text(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def mix_sources(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_copies: int = 3,
    size: Column | None = None,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` to every row.

    A budget of ``share`` times the total ``size`` (word count by default) is allocated to sources by
    ``weight``, an expression over ``source`` and its ``rank_no``. Each target is capped at
    ``max_copies`` times the source size, and the excess is redistributed to the other sources by
    weight. ``preference`` may reference any column, including the new ``size``. By default it grows
    logarithmically with size, which favours full documents over fragments. ``taken`` is ``copies``
    times ``size``.

    Sampling is deterministic: the random number is a hash of ``seed``, ``doc_id`` and the size, so
    rows with equal values are sampled together. Null texts have size 0, and a null source is treated
    as its own source. A null, negative or non-finite size, weight or preference is treated as 0.
    Documents with zero preference get only the whole copies. Empty input gives empty output.
    """
    if share < 0 or max_copies < 1:
        raise ValueError("share must not be negative and max_copies must be at least 1")
    size = word_count() if size is None else F.greatest(size.try_cast("long"), F.lit(0))
    sized_df = with_struct_fields(docs, F.struct(size.alias("size")), ["size"])
    random_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 12)
    draw = F.struct(
        F.col("size"),
        _positive_part(
            F.log2(F.col("size") + 2) if preference is None else preference
        ).alias("preference"),
        ((random_bits + 0.5) / 2**52).alias("uniform"),
    )
    # Encode the source as a null-safe join key that sorts nulls last.
    source_key = F.coalesce(
        F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")
    )

    scratch_dir = create_scratch_dir(docs.sparkSession, "mix")
    with scratch_scope(docs.sparkSession):
        draws_df = staged(
            sized_df.select(source_key.alias("key"), draw.alias("draw")), "draws"
        )
        quotas_df = staged(
            _compute_quotas(draws_df, weight, share, max_copies), "quotas"
        )
        plans_df = quotas_df.join(
            _rank_thresholds(draws_df, quotas_df), "key", "left"
        ).fillna({"cutoff": 0.0})
        plans_df = materialize_in(plans_df, scratch_dir)

    key_col = unique_column_name(sized_df, "key")
    plan_col = unique_column_name(sized_df, "plan")
    plans_df = plans_df.select(
        F.col("key").alias(key_col), F.struct("*").alias(plan_col)
    )
    plan = F.col(plan_col)
    copies = plan["whole_copies"] + (
        _pareto_rank(draw, plan["rate"]) < plan["cutoff"]
    ).cast("int")
    new_columns = {
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": copies,
        "taken": copies * F.col("size"),
    }
    joined_df = lookup_join(
        sized_df.select("*", source_key.alias(key_col)), plans_df, key_col
    )
    return joined_df.select(
        *without(sized_df, new_columns), *alias_columns(new_columns)
    )


def repeat_and_shuffle(mixed_df: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat each row of `mix_sources` ``copies`` times and shuffle deterministically to interleave the sources."""
    copy_col = unique_column_name(mixed_df, "copy_no")
    copy_numbers = F.explode(F.sequence(F.lit(1), "copies")).alias(copy_col)
    shuffle_key = F.xxhash64(F.lit(seed), "doc_id", "size", copy_col)
    repeated_df = mixed_df.filter("copies > 0").select("*", copy_numbers)
    return (
        repeated_df.repartition(shuffle_key)
        .sortWithinPartitions(shuffle_key)
        .drop(copy_col)
    )


def _positive_part(value: Column) -> Column:
    value = value.cast("double")
    return F.when((value > 0) & (value < float("inf")), value).otherwise(0.0)


def _exact_sum(value: Column) -> Column:
    """Sum doubles as decimals so that the result does not depend on row order."""
    return F.coalesce(F.sum(value.cast("decimal(38, 12)")).cast("double"), F.lit(0.0))


def _compute_quotas(
    draws_df: DataFrame, weight: Column, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's target, whole copies, words left to sample and probability per unit of preference."""
    totals_df = draws_df.groupBy("key").agg(
        F.sum("draw.size").alias("source_size"),
        _exact_sum(F.col("draw.size") * F.col("draw.preference")).alias("mass"),
    )
    source = F.when(F.col("key") != "1", F.substr("key", F.lit(2)))
    sources_df = with_rank(totals_df, ["key"]).withColumn("source", source)
    sources_df = sources_df.withColumns(
        {"weight": _positive_part(weight), "cap": F.col("source_size") * max_copies}
    )

    target = F.least(
        F.col("cap").cast("double"),
        _solve_words_per_weight(sources_df, share) * F.col("weight"),
    )
    whole_copies = F.coalesce(
        F.floor(F.try_divide(target, "source_size")), F.lit(0)
    ).cast("int")
    remainder = target - whole_copies * F.col("source_size")
    rate = F.coalesce(F.try_divide(remainder, "mass"), F.lit(0.0))
    quota_columns = {
        "target": target,
        "whole_copies": whole_copies,
        "wanted": remainder,
        "rate": rate,
    }
    return sources_df.select("key", "source_size", *alias_columns(quota_columns))


def _solve_words_per_weight(sources_df: DataFrame, share: float) -> float:
    """Find the words per unit of weight by water-filling, iterating until no more sources reach their cap."""
    words_per_weight = 0.0
    while True:
        is_capped = F.col("cap") <= words_per_weight * F.col("weight")
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("cap")).otherwise(0)),
            _exact_sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_estimate := (share * total_words - capped_words) / uncapped_weight)
            <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = next_estimate


def _pareto_rank(draw: Column, rate: Column) -> Column:
    """Return the Pareto ranking value ``q = odds(u) / odds(p)``, mapped to [0, 1] as ``q / (1 + q)``."""
    uniform = draw["uniform"]
    probability = F.least(rate * draw["preference"], F.lit(1.0))
    numerator = uniform * (1 - probability)
    return numerator / (numerator + probability * (1 - uniform))


def _rank_thresholds(draws_df: DataFrame, quotas_df: DataFrame) -> DataFrame:
    """For each source that needs sampling, find the rank threshold whose sample is closest to ``wanted`` words."""
    rank = _pareto_rank(F.col("draw"), F.col("rate"))
    boundaries_df = quotas_df.filter("wanted > 0").select(
        "key", "rate", "wanted", F.lit(0.0).alias("low")
    )
    bin_width = 1.0
    for _ in range(_REFINEMENT_PASSES):
        candidates_df = lookup_join(
            draws_df.filter("draw.size > 0"), boundaries_df, "key", "inner"
        )
        candidates_df = candidates_df.filter(
            (rank >= F.col("low")) & (rank < F.col("low") + bin_width)
        )
        bin_width /= _HISTOGRAM_BINS
        bin_start = (F.floor(rank / bin_width) * bin_width).alias("low")
        histogram_df = candidates_df.groupBy("key", "rate", "wanted", bin_start).agg(
            F.sum("draw.size").alias("words")
        )
        preceding_words = F.sum("words").over(
            Window.partitionBy("key").orderBy("low")
        ) - F.col("words")
        eligible_bins_df = histogram_df.withColumn(
            "wanted", F.col("wanted") - preceding_words
        ).filter("wanted > 0")
        last_bin = F.max(F.struct("low", "rate", "wanted", "words")).alias("edge")
        boundaries_df = staged(
            eligible_bins_df.groupBy("key").agg(last_bin).select("key", "edge.*"),
            "edges",
        )
    include_last_bin = F.col("wanted") > F.col("words") / 2
    return boundaries_df.select(
        "key", (F.col("low") + include_last_bin.cast("int") * bin_width).alias("cutoff")
    )
