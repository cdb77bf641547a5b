"""Global ranking and top-k per group, without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gelsieve.sources.scratch import checkpointed

# monotonically_increasing_id stores the row offset in these low bits and the partition ID above.
_ROW_OFFSET_BITS = 33


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str = "rank_no"
) -> DataFrame:
    """Sort by ``order_by``, which must have no ties, and number the rows from 1.

    An unpartitioned window would sort everything in one task. Here the sort is range partitioned,
    and a row's rank is its position in its partition plus the sizes of the preceding partitions.
    The checkpoint fixes the sampled range bounds; one count per partition is collected.
    The result stays sorted, so writing it needs no further shuffle.
    """
    return rank_and_count(df, order_by, rank_col)[0]


def rank_and_count(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str = "rank_no"
) -> tuple[DataFrame, int]:
    """Return the result of `with_rank` and the row count, which is computed as a by-product."""
    sorted_df = checkpointed(
        df.orderBy(*order_by).withColumn(rank_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(rank_col, _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    start_ranks = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    first_rank = F.expr(f"array({', '.join(f'{start}L' for start in start_ranks)})")[
        partition_id
    ]
    rank = first_rank + F.col(rank_col).bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    return sorted_df.withColumn(rank_col, rank), sum(partition_sizes.values())


def with_range_partition_id(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Split the rows into range partitions of similar size and add the partition ID as ``slice``.

    A window partitioned by group and ``slice`` then fits in one task, regardless of group size.
    The range bounds are sampled, so checkpoint the result before reading it twice.
    """
    return df.repartitionByRange(*order_by).withColumn("slice", F.spark_partition_id())


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 as ``rank_no``.

    Spark applies the limit in each task before the shuffle, so only a large group's local top rows
    are shuffled. This holds for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000).
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank_no", row_number).filter(F.col("rank_no") <= k)


def top_rows(df: DataFrame, order_by: Sequence[str], k: int) -> DataFrame:
    """Return the first ``k`` rows of the table in ascending order, numbered from 1 as ``rank_no``."""
    entry = F.struct(*order_by, F.struct("*").alias("row"))
    top_k = (
        df.orderBy(*order_by)
        .limit(k)
        .agg(F.sort_array(F.collect_list(entry)).alias("all"))
    )
    return top_k.select(F.posexplode("all").alias("place", "entry")).select(
        (F.col("place") + 1).alias("rank_no"), "entry.row.*"
    )
