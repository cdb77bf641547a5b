"""An exact Jaccard self-join on word shingles using a token-group matrix.

1. Texts with the same shingle set are deduplicated into one node. A node is represented by its
   rarest shingles, its *tokens*. Any matching node must share a known minimum number of them.
2. Near duplicates share many tokens that occur in exactly the same nodes, so such tokens are merged
   into one weighted *token group* (``circle``). Nodes around the same high-weight token group form a
   *cluster* (``family``), and each cluster is partitioned into node *groups* of bounded size.
3. The matrix stores the union of the tokens of each cluster and each group. Counting a node's tokens
   in a union gives an upper bound on its overlap with every member. The bound is applied to clusters
   first, and nodes with no candidate cluster are pruned without shuffling their text.
4. The members of each group are compared with each other and with the cluster's most central node,
   its ``leader``. Members connected to the leader are marked ``settled`` and need not be compared
   with each other again, so the cost of a large set of near duplicates is linear in its size.
5. Each node is compared with its remaining candidate groups. Candidates are verified on the full
   texts, and each group yields a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gelsieve.functions.literals import quoted
from gelsieve.llm.batches import map_groups, sum_vectors, with_text_fields
from gelsieve.llm.components import connected_components
from gelsieve.llm.expressions import sanitized_text
from gelsieve.llm.filtered_joins import (
    prefiltered_anti_join,
    prefiltered_inner_join,
    split_by_filter,
)
from gelsieve.llm.shingles import (
    SIGNATURE_SCHEMA,
    ShingleFrequencyOrder,
    Similarity,
    count_shingles,
    link_group,
)
from gelsieve.operators.frames import (
    lookup_join,
    create_local_dataframe,
    union_by_name,
    unique_column_name,
)
from gelsieve.sources.scratch import (
    create_scratch_dir,
    scratch_scope,
    staged,
    materialize_in,
)

# Target text size per group. Short texts count as a minimum size, which also bounds the row count.
GROUP_BYTES = 2**20
_LEAST_TEXT_BYTES = 2**11

_GROUP = ["family", "part", "settled"]
_LINK_SCHEMA = pa.schema({"node": pa.int64(), "root": pa.int64()})
_RESULT_COLUMNS = (
    "doc_id long, text_hash long, n_shingles long, component_id long, is_first boolean"
)


def jaccard_components(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``is_first`` for each document.

    Text is split into words on ASCII whitespace, and only A to Z are lowercased. A text with fewer
    words than the shingle width is a single shingle. ``component_id`` is the smallest ``doc_id`` in
    the connected component, and ``is_first`` marks exactly one row per component, which has that ID.
    ``group_bytes`` affects only how the work is partitioned.

    Only ``doc_id`` and ``text`` are read, and text is not truncated. A text that is null or has no
    words matches nothing. Rows with a duplicate or null ID are separate documents; a component whose
    IDs are all null has a null ``component_id``. Empty input returns no rows.
    """
    return _compute_components(docs, similarity, group_bytes).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Keep the full row with the smallest ``doc_id`` in each component of `jaccard_components`.

    Ties on both ID and text are broken arbitrarily. Rows without words are always kept.
    """
    key = unique_column_name(docs, "row_key")
    keep_one_col = unique_column_name(docs, "one_stays")
    duplicates = (
        _compute_components(docs, similarity, group_bytes)
        .groupBy(F.struct("doc_id", "text_hash").alias(key))
        .agg(F.max("is_first").alias(keep_one_col), F.min("is_first").alias("all_stay"))
        .filter("NOT all_stay")
    )
    duplicates = staged(duplicates.drop("all_stay"), "contested")
    keyed = docs.select("*", _row_key().alias(key))
    deduped_ties = prefiltered_inner_join(
        keyed, duplicates.filter(keep_one_col), key
    ).dropDuplicates([key])
    return union_by_name(
        df.select(*map(quoted, docs.columns))
        for df in (prefiltered_anti_join(keyed, duplicates, key), deduped_ties)
    )


def _compute_components(
    docs: DataFrame, similarity: Similarity, group_bytes: int
) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select(_row_key().alias("row_key"), sanitized_text().alias("text"))
    counts = sum_vectors(
        texts.select("text"),
        lambda batch: count_shingles(batch["text"], similarity.width),
    )
    if not counts:
        return create_local_dataframe(spark, [], _RESULT_COLUMNS)

    output_dir = create_scratch_dir(spark, "components")
    with scratch_scope(spark):
        rows = _compute_signatures(
            texts, ShingleFrequencyOrder.from_counts(**counts), similarity
        )
        nodes = _distinct_nodes(rows)
        postings = _cluster_postings(_with_token_groups(rows, nodes))
        candidate_clusters = _candidate_clusters(postings, similarity)
        members = _members(nodes, candidate_clusters, group_bytes)
        contents = _with_text(members, texts)
        members = _with_local_components(
            members, _link_within_groups(contents, similarity)
        )
        boundary = _boundary_members(members, candidate_clusters)
        if boundary.isEmpty():
            roots = members.select("node", F.col("label").alias("root"))
        else:
            candidates = _visits(postings, candidate_clusters, boundary)
            roots = _resolve_roots(
                members,
                _link_across_groups(
                    contents, boundary, candidates, similarity, group_bytes
                ),
            )
        return materialize_in(_with_components(rows, nodes, roots), output_dir)


def _row_key() -> Column:
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(sanitized_text()).alias("text_hash"),
    )


def _compute_signatures(
    texts: DataFrame, shingle_order: ShingleFrequencyOrder, similarity: Similarity
) -> DataFrame:
    """Compute each row's signature and node ID, materialising the result to keep the IDs stable."""
    signatures = with_text_fields(
        texts,
        lambda batch: shingle_order.signatures(batch, similarity),
        SIGNATURE_SCHEMA,
    )
    weight = F.greatest(F.octet_length("text"), F.lit(_LEAST_TEXT_BYTES))
    with_ids = signatures.withColumns(
        {"node": F.monotonically_increasing_id(), "weight": weight}
    )
    return staged(with_ids.drop("text"), "signatures")


def _distinct_nodes(rows: DataFrame) -> DataFrame:
    """Deduplicate by shingle set, keeping the smallest ID. ``precedence`` is the sort key, null IDs last."""
    precedence = F.struct(
        F.isnull("row_key.doc_id").alias("lacks_id"), "row_key.*", "node"
    )
    first_row = F.min(
        F.struct(
            precedence.alias("precedence"),
            "node",
            "row_key",
            "n_shingles",
            "needed",
            "weight",
        )
    )
    shingle_sets = (
        rows.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(first_row.alias("first"))
    )
    return staged(shingle_sets.select("fingerprint", "first.*"), "nodes")


def _with_token_groups(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return nodes sharing enough tokens to match, with token groups (``circles``) and the top one as ``anchor``.

    Token groups are ranked by weight and identified by a hash of their nodes. A collision only loosens the bounds.
    """
    excluded = staged(rows.select("node").join(nodes, "node", "left_anti"), "copies")
    signatures = prefiltered_anti_join(rows.select("node", "tokens"), excluded, "node")
    postings = signatures.select(F.explode("tokens").alias("token"), "node")
    token_stats = postings.groupBy("token").agg(
        (F.count("*") - 1).alias("others"),
        F.bit_xor(F.xxhash64("node")).alias("circle"),
    )
    shared_tokens = staged(token_stats.filter("others > 0"), "shared-tokens")

    token_groups = prefiltered_inner_join(postings, shared_tokens, "token").groupBy(
        "node", "circle"
    )
    token_groups = token_groups.agg(
        F.count("*").alias("n_tokens"), F.sum("others").alias("meetings")
    )
    per_node = token_groups.groupBy("node").agg(
        F.collect_list(F.struct("circle", "n_tokens")).alias("circles"),
        F.sum("n_tokens").alias("n_shared"),
        F.max(F.struct("meetings", "circle")).alias("anchor"),
    )
    with_sizes = per_node.join(nodes.select("node", "n_shingles", "needed"), "node")
    return staged(with_sizes.filter("n_shared >= needed"), "circles")


def _cluster_postings(nodes: DataFrame) -> DataFrame:
    """Return one row per node and token group (``circle``), with ``n_tokens`` and the cluster (``family``).

    The cluster is the highest-weight anchor among the nodes that contain this node's anchor, so a
    near duplicate that happens to lack the others' anchor is still assigned to their cluster.
    """
    anchors = nodes.select(F.explode("circles.circle").alias("circle"), "anchor")
    clusters = anchors.groupBy("circle").agg(F.max("anchor")["circle"].alias("family"))
    clustered = lookup_join(
        nodes.withColumn("circle", F.col("anchor.circle")), clusters, "circle"
    )
    return staged(
        clustered.select("node", "family", "n_shingles", "needed", F.inline("circles")),
        "postings",
    )


def _candidate_clusters(postings: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair each node with every ``target`` cluster whose other members pass the length and overlap filters."""
    size = F.col("n_shingles")
    matrix = postings.groupBy("circle", F.col("family").alias("target")).agg(
        F.count("*").alias("holders"),
        F.min(size).alias("smallest"),
        F.max(size).alias("largest"),
    )
    matches = (
        lookup_join(postings, matrix, "circle", "inner")
        .filter("target != family OR holders > 1")
        .filter(100 * F.col("largest") >= similarity.percent * size)
        .filter(100 * size >= similarity.percent * F.col("smallest"))
    )
    bounds = matches.groupBy("node", "needed", "family", "target").agg(
        F.sum("n_tokens").alias("bound"),
        F.sum(F.col("n_tokens") * F.col("holders")).alias("centrality"),
    )
    return staged(bounds.filter("bound >= needed"), "reach")


def _members(nodes: DataFrame, reach: DataFrame, group_bytes: int) -> DataFrame:
    """Assign a group and a cluster ``leader`` to each node that has a candidate cluster in ``reach``."""
    candidates = reach.groupBy("node", "family").agg(
        F.max("centrality").alias("centrality")
    )
    candidates = candidates.join(nodes.select("node", "row_key", "weight"), "node")
    clusters = candidates.groupBy("family").agg(
        F.ceil(F.sum("weight") / group_bytes).alias("parts"),
        F.max_by("node", F.struct("centrality", -F.col("node"))).alias("leader"),
    )
    members = lookup_join(candidates, clusters, "family").withColumn(
        "part", F.pmod(F.xxhash64("node"), "parts")
    )
    return staged(members.drop("centrality"), "members")


def _with_text(members: DataFrame, texts: DataFrame) -> DataFrame:
    candidates, _ = split_by_filter(texts, members, "row_key")
    return staged(
        candidates.dropDuplicates(["row_key"]).join(members, "row_key"), "contents"
    )


def _link_within_groups(contents: DataFrame, similarity: Similarity) -> DataFrame:
    """Link each member to the root of its component within its group, preferring the leader as root."""
    leaders = contents.filter("node = leader").select("family", "parts", "node", "text")
    non_leaders = contents.filter("node != leader").select(
        "family", "part", "node", "text"
    )
    replicated_leaders = leaders.withColumn(
        "part", F.explode(F.expr("sequence(0, parts - 1)"))
    ).drop("parts")
    candidates = replicated_leaders.withColumn("turn", F.lit(0)).unionByName(
        non_leaders.withColumn("turn", F.lit(1))
    )
    candidates = candidates.withColumns(
        {"is_member": F.lit(True), "is_query": F.lit(True)}
    )
    return _link_candidates(candidates, ["family", "part"], similarity)


def _with_local_components(members: DataFrame, local_edges: DataFrame) -> DataFrame:
    """Add ``label``, the root of the member's local component, and ``settled``, whether that root is the leader."""
    label = F.coalesce("root", "node")
    joined = members.join(local_edges, "node", "left")
    return staged(
        joined.withColumns({"label": label, "settled": label == F.col("leader")}),
        "labelled-members",
    )


def _boundary_members(members: DataFrame, reach: DataFrame) -> DataFrame:
    """Return the members that may have a cross-group edge. Both endpoints of any such edge are included."""
    cross_cluster = (
        reach.filter("target != family")
        .select("node", F.lit(True).alias("reaches_out"))
        .distinct()
    )
    return staged(
        members.join(cross_cluster, "node", "left").filter("reaches_out OR parts > 1"),
        "restless",
    )


def _build_probes(group_postings: DataFrame) -> DataFrame:
    """Pair each posting with the settled or unsettled cluster subsets to probe for its token group.

    A settled node does not probe the settled groups of its own cluster.
    """
    subsets = group_postings.select("circle", "home.settled", "home.family").distinct()
    source = F.struct("home.settled", "home.family")
    target = F.struct("settled", "family")
    should_probe = (source < target) | (source == target) & ~F.col("settled")
    return (
        lookup_join(group_postings, subsets, "circle", "inner")
        .filter(should_probe)
        .filter("home.family != family OR parts > 1")
    )


def _visits(postings: DataFrame, reach: DataFrame, restless: DataFrame) -> DataFrame:
    """Pair each boundary node with its remaining candidate groups. Nodes probe only groups with a higher key."""
    node_groups = restless.select(
        "node", "weight", "parts", F.struct("settled", "family", "part").alias("home")
    )
    group_postings = staged(
        postings.select("node", "circle", "n_tokens").join(node_groups, "node"),
        "group-postings",
    )
    matrix = group_postings.select("circle", "home.*").distinct()

    candidate_clusters = reach.select("node", "needed", F.col("target").alias("family"))
    probes = _build_probes(group_postings).join(candidate_clusters, ["node", "family"])
    matches = lookup_join(probes, matrix, ["circle", "family", "settled"], "inner")
    is_cross_group = (F.col("home.family") != F.col("family")) | (
        F.col("home.part") != F.col("part")
    )
    matches = matches.filter(
        is_cross_group & (F.col("home") < F.struct("settled", "family", "part"))
    )
    bounds = matches.groupBy("node", "needed", "weight", *_GROUP).agg(
        F.sum("n_tokens").alias("bound")
    )
    return staged(
        bounds.filter("bound >= needed").select("node", "weight", *_GROUP), "visits"
    )


def _link_across_groups(
    contents: DataFrame,
    restless: DataFrame,
    candidates: DataFrame,
    similarity: Similarity,
    group_bytes: int,
) -> DataFrame:
    """Return edges between local component labels. Heavily probed groups are replicated and their queries salted."""
    salt_counts = candidates.groupBy(*_GROUP).agg(
        F.ceil(F.sum("weight") / group_bytes).alias("sittings")
    )
    queries = lookup_join(candidates, salt_counts, _GROUP).select(
        *_GROUP,
        "node",
        F.pmod(F.xxhash64("node", "family"), "sittings").alias("sitting"),
    )
    members = lookup_join(restless, salt_counts, _GROUP, "inner").select(
        *_GROUP, "node", F.explode(F.expr("sequence(0, sittings - 1)")).alias("sitting")
    )
    salted = members.withColumn("is_member", F.lit(True)).unionByName(
        queries.withColumn("is_member", F.lit(False))
    )
    texts = prefiltered_inner_join(
        contents.select("node", "text"), restless.select("node", "label"), "node"
    )
    salted_texts = lookup_join(salted, texts, "node", "inner").withColumns(
        {"node": F.col("label"), "is_query": ~F.col("is_member"), "turn": F.lit(0)}
    )
    return _link_candidates(salted_texts, [*_GROUP, "sitting"], similarity)


def _link_candidates(
    candidates: DataFrame, keys: Sequence[str], similarity: Similarity
) -> DataFrame:
    """Group by ``keys`` and link each node to the first node in its component, ordered by ``turn`` and ID."""

    def find_edges(group: pa.Table) -> pa.Table:
        group = group.sort_by([("turn", "ascending"), ("node", "ascending")])
        nodes, is_member, is_query = (
            np.asarray(group[name]) for name in ("node", "is_member", "is_query")
        )
        roots = nodes[
            link_group(group["text"].combine_chunks(), is_member, is_query, similarity)
        ]
        return pa.table([nodes[nodes != roots], roots[nodes != roots]], _LINK_SCHEMA)

    return map_groups(
        candidates.select(*keys, "turn", "node", "is_member", "is_query", "text"),
        keys,
        find_edges,
        _LINK_SCHEMA,
    )


def _resolve_roots(members: DataFrame, cross_group_edges: DataFrame) -> DataFrame:
    label_roots = connected_components(cross_group_edges).toDF("label", "root")
    labels = lookup_join(members.select("node", "label"), label_roots, "label")
    return labels.select("node", F.coalesce("root", "label").alias("root"))


def _with_components(rows: DataFrame, nodes: DataFrame, roots: DataFrame) -> DataFrame:
    root = F.coalesce("root", "node").alias("root")
    node_roots = staged(
        nodes.join(roots, "node", "left").select("fingerprint", "precedence", root),
        "roots",
    )
    representatives = node_roots.groupBy("root").agg(F.min("precedence").alias("first"))
    components = lookup_join(node_roots, representatives, "root").select(
        "fingerprint", "first"
    )
    return lookup_join(rows, components, "fingerprint").select(
        "row_key.*",
        "n_shingles",
        F.coalesce("first.doc_id", "row_key.doc_id").alias("component_id"),
        F.coalesce(F.col("first.node") == F.col("node"), F.lit(True)).alias("is_first"),
    )
