"""Exact top-k inner product search using score-at-a-time traversal of an impact-ordered index.

Components are quantised to integer impacts. Within a shard of the index, the rows that have the same
impact in the same dimension form a posting segment, and segments are stored by descending absolute
impact. A search accumulates scores one segment at a time. The Cauchy-Schwarz inequality bounds the
contribution of the unread postings, so rows that cannot reach the top k are safely pruned. The
search terminates early once rescoring the remaining candidates exactly is cheaper than continuing.

Every query block is searched against every shard, and both are of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gelsieve.llm.batches import map_groups, ship_package
from gelsieve.operators.ordering import top_per_group
from gelsieve.sources.scratch import (
    create_scratch_dir,
    scratch_scope,
    staged,
    materialize_in,
)

# Below this squared norm, no score or difference of scores overflows 64 bits.
_MAX_SQUARED_LENGTH = 2.0**61

_QUERIES_PER_PASS = 256
# Scoring one component exactly takes about as long as reading this many postings.
_RESCORING_COST = 4

_SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "ids": pa.list_(pa.int64()),
        "vectors": pa.list_(pa.int64()),
        "impacts": pa.list_(pa.int64()),
        "dimensions": pa.list_(pa.int32()),
        "bounds": pa.list_(pa.int64()),
        "postings": pa.list_(pa.int32()),
    }
)
_HIT_SCHEMA = pa.schema(dict.fromkeys(("query_id", "vec_id", "score"), pa.int64()))


@dataclass(frozen=True)
class Shard:
    """An index shard, sorted by ID. Segment ``i`` lists the rows ``postings[bounds[i] : bounds[i + 1]]``."""

    ids: np.ndarray
    vectors: np.ndarray
    impacts: np.ndarray
    dimensions: np.ndarray
    bounds: np.ndarray
    postings: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> Shard:
        rows, dimensions = np.nonzero(vectors)
        impacts = vectors[rows, dimensions]
        order = np.lexsort((impacts, dimensions, -np.abs(impacts)))
        rows = rows[order]
        dimensions = dimensions[order]
        impacts = impacts[order]
        starts = np.flatnonzero(
            np.diff(impacts, prepend=0) | np.diff(dimensions, prepend=0)
        )
        return cls(
            ids,
            vectors,
            impacts[starts],
            dimensions[starts],
            np.append(starts, len(rows)),
            rows,
        )

    def search(
        self, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the IDs and scores of the top ``k`` rows for each query."""
        for start in range(0, len(queries), _QUERIES_PER_PASS):
            batch = queries[start : start + _QUERIES_PER_PASS]
            is_candidate, _ = self.possible_members(batch, min(k, len(self.ids)))
            for query, rows in zip(batch, map(np.flatnonzero, is_candidate)):
                scores = self.vectors[rows] @ query
                top_indices = np.argsort(-scores, kind="stable")[:k]
                yield self.ids[rows[top_indices]], scores[top_indices]

    def possible_members(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, int]:
        """Return a mask of each query's top ``k`` candidate rows and the number of postings read."""
        residual_sq_norms = (self.vectors**2).sum(axis=1)
        query_norms = np.sqrt((queries**2).sum(axis=1))
        max_score = max(math.sqrt(residual_sq_norms.max()), 1) * max(
            query_norms.max(), 1
        )
        score_type = np.min_scalar_type(-2 * math.ceil(max_score) - 2)
        weights = np.ascontiguousarray(queries.T, score_type)
        scores = np.zeros((len(self.ids), len(queries)), score_type)
        is_candidate = np.ones(scores.T.shape, bool)
        n_read = 0

        # Check for early termination each time the impacts halve.
        tier_ends = np.flatnonzero(np.diff(np.frexp(self.impacts)[1], append=0)) + 1
        for start, end in zip([0, *tier_ends], tier_ends):
            for segment in range(start, end):
                rows = self.postings[self.bounds[segment] : self.bounds[segment + 1]]
                impact = int(self.impacts[segment])
                scores[rows] += impact * weights[self.dimensions[segment]]
                residual_sq_norms[rows] -= impact**2
            n_read = int(self.bounds[end])
            is_candidate = self._not_ruled_out(
                queries, query_norms, scores.T, residual_sq_norms, k
            )
            rescoring_cost = (
                _RESCORING_COST * np.count_nonzero(is_candidate) * queries.shape[1]
            )
            if rescoring_cost <= (len(self.postings) - n_read) * len(queries):
                break
        return is_candidate, n_read

    def _not_ruled_out(
        self,
        queries: np.ndarray,
        query_norms: np.ndarray,
        scores: np.ndarray,
        residual_sq_norms: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Return the candidate mask, pruning rows whose upper bound is below the exact scores of ``k`` others."""
        scores = np.ascontiguousarray(scores, np.promote_types(scores.dtype, np.int32))
        # The margin covers floating-point rounding error in the square roots.
        residual_norms = np.sqrt(residual_sq_norms) * (1 + 1e-12)
        is_candidate = np.empty(scores.shape, bool)
        for i, (query, query_norm, partial_scores) in enumerate(
            zip(queries, query_norms, scores)
        ):
            top_indices = np.argpartition(partial_scores, -k)[-k:]
            threshold = int((self.vectors[top_indices] @ query).min())
            is_candidate[i] = threshold - partial_scores <= query_norm * residual_norms
        return is_candidate


@dataclass(frozen=True)
class ImpactIndex:
    """An impact-ordered index stored as one row per shard, with shard IDs below ``n_shards``."""

    shards: DataFrame
    n_shards: int
    scale: float

    def top_k(
        self,
        queries: DataFrame,
        k: int,
        skip_own_id: bool = False,
        queries_per_block: int = 8192,
    ) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` rows.

        Queries have ``vec_id`` and ``embedding`` and are preprocessed as in `build_impact_index`. The
        score is the inner product of the impacts. Ties go to the smaller ``vec_id``. If the index has
        fewer than ``k`` rows, all are returned. An empty index or query table returns no rows.
        """

        def search_shard(shard_table: pa.Table, block: pa.Table) -> pa.Table:
            if not len(shard_table) or not len(block):
                return _HIT_SCHEMA.empty_table()
            shard = _deserialize_shard(shard_table)
            results = list(
                shard.search(
                    _to_padded_matrix(block["impacts"], shard.vectors.shape[1]),
                    k + skip_own_id,
                )
            )
            query_ids = np.repeat(
                block["vec_id"].to_numpy(), [len(ids) for ids, _ in results]
            )
            return pa.table(
                [query_ids, *map(np.concatenate, zip(*results))], _HIT_SCHEMA
            )

        spark = queries.sparkSession
        ship_package(spark)
        queries = staged(_quantise_vectors(queries, self.scale), "queries")
        n_blocks = max(1, math.ceil(queries.count() / queries_per_block))
        sides = (
            self.shards.withColumn("block", _explode_buckets(n_blocks)),
            queries.withColumn("block", _hash_bucket(n_blocks)).withColumn(
                "shard", _explode_buckets(self.n_shards)
            ),
        )
        # Each (shard, block) pair is small but compute-heavy, so AQE must not coalesce the partitions.
        n_partitions = min(
            4 * self.n_shards * n_blocks, 64 * spark.sparkContext.defaultParallelism
        )
        shards, blocks = (
            side.repartition(n_partitions, "shard", "block").groupBy("shard", "block")
            for side in sides
        )
        hits = shards.cogroup(blocks).applyInArrow(
            search_shard, from_arrow_schema(_HIT_SCHEMA)
        )
        if skip_own_id:
            hits = hits.where("query_id != vec_id")
        top_hits = top_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
        return top_hits.select(
            "query_id", F.col("rank_no").alias("rank"), "vec_id", "score"
        )


def build_impact_index(
    vectors: DataFrame, scale: float = 64.0, rows_per_shard: int = 8192
) -> ImpactIndex:
    """Index each ``embedding`` by ``vec_id``, quantised as ``floor(scale * x)``. Other columns are ignored.

    A row is dropped if its ID or vector is null, if a component is null or not finite, or if the
    norm is large enough for scores to overflow 64 bits. Shorter vectors are zero-padded. Rows are
    deduplicated by ID, keeping the lexicographically smallest impacts. Rows are sharded by a hash of
    their ID, so identical vectors do not cause skew.
    """

    def index_shard(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        shard = Shard.build(
            table["vec_id"].to_numpy(), _to_padded_matrix(table["impacts"])
        )
        columns = {
            name: pa.ListArray.from_arrays([0, arr.size], arr.ravel())
            for name, arr in vars(shard).items()
        }
        return pa.table({"shard": table["shard"][:1], **columns}).cast(_SHARD_SCHEMA)

    output_dir = create_scratch_dir(vectors.sparkSession, "impact-index")
    with scratch_scope(vectors.sparkSession):
        quantised = staged(_quantise_vectors(vectors, scale), "impacts")
        n_shards = max(1, math.ceil(quantised.count() / rows_per_shard))
        shards = map_groups(
            quantised.withColumn("shard", _hash_bucket(n_shards)),
            ["shard"],
            index_shard,
            _SHARD_SCHEMA,
        )
        return ImpactIndex(materialize_in(shards, output_dir), n_shards, scale)


def _quantise_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    scaled = F.transform("embedding", lambda value: value.cast("double") * scale)
    # A null component makes this null, and NaN compares as larger than any number.
    squared_norm = F.aggregate(
        scaled, F.lit(0.0), lambda acc, value: acc + value * value
    )
    valid_df = vectors.where(
        F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_LENGTH)
    )
    impacts = F.min(F.transform(scaled, lambda value: F.floor(value))).alias("impacts")
    return valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(impacts)


def _hash_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_buckets)).cast("int")


def _explode_buckets(n_buckets: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded or truncated to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def _deserialize_shard(shard_table: pa.Table) -> Shard:
    fields = {
        name: shard_table[name][0].values.to_numpy() for name in _SHARD_SCHEMA.names[1:]
    }
    return Shard(
        **fields | {"vectors": fields["vectors"].reshape(len(fields["ids"]), -1)}
    )
