"""Exact Jaccard similarity self-join on word shingles, with multiple prefix filters.

Implements Rong et al., "Efficient and Scalable Processing of String Similarity Join" (2013).
Shingle sets are grouped into one *bucket* per prefix token under the first global ordering. A
candidate pair from a bucket is verified only if it also shares a prefix token under every other
ordering. Identical sets are deduplicated into one *node*, and texts are shuffled only for pairs
that pass all filters.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    when,
)
from xxhash import xxh3_128_digest

from stressledger.functions.sql import aliased_exprs
from stressledger.llm.shingles import (
    TOKEN_HASH_BITS,
    SimilarityConfig,
    compute_frequency_levels,
)
from stressledger.llm.tasks import (
    each_value,
    list_array,
    broadcast_model,
    split_batches_by_size,
    utf8,
    with_struct_fields,
)
from stressledger.operators.graph import connected_components
from stressledger.operators.joins import lookup, prefilter_by_keys
from stressledger.sources.scratch import materialize

# In buckets with more nodes than this, nodes are first compared only with the bucket's leaders.
CROWDED_BUCKET_NODES = 32


def _text_key(text: str) -> Column:
    return unhex(sha2(utf8(text), 256)).alias("text_key")


def _pack_as_other(buckets: DataFrame, *keys: str) -> DataFrame:
    return buckets.selectExpr(*keys, "struct(*) AS other")


def _filter_candidate_pairs(pairs: DataFrame) -> DataFrame:
    size_filtered = pairs.where("other.size <= reach AND size <= other.reach")
    return size_filtered.selectExpr("node AS a", "other.node AS b")


def _join_node_attributes(pairs: DataFrame, node_attrs: DataFrame) -> DataFrame:
    """Join node attributes to each pair as `of_a` and `of_b`, shuffling only referenced nodes.

    Leaders are heavily skewed keys on the `b` side. A sort-merge join can split their pairs across
    tasks, whereas broadcasting the pairs would send them all to the one task that reads the leader.
    """
    for side in ("a", "b"):
        side_attrs = prefilter_by_keys(
            node_attrs.selectExpr(f"node AS {side}", f"struct(*) AS of_{side}"),
            pairs,
            [side],
        )
        pairs = lookup(pairs, side_attrs.hint("merge"), [side])
    return pairs


def _generate_bucket_pairs(buckets: DataFrame) -> DataFrame:
    others = _pack_as_other(buckets, "token")
    return _filter_candidate_pairs(
        lookup(buckets, others, ["token"], where="node < other.node")
    )


def _select_bucket_leaders(buckets: DataFrame) -> DataFrame:
    """Select up to three leaders per bucket: the nodes most likely to match the others.

    These are the node with the most exact duplicates, the node with the largest `reach`, and the
    node with the largest `reach` among those of the most common set size.
    """
    member_expr = "struct(reach, n_copies, node, size)"
    stats_by_size = buckets.groupBy("token", "size").agg(
        *aliased_exprs(
            n="count(*)",
            farthest=f"max({member_expr})",
            copied=f"max((n_copies, {member_expr} AS it))",
        )
    )
    leaders_expr = "array(max(copied).it, max(farthest), max((n, farthest)).farthest)"
    return stats_by_size.groupBy("token").agg(
        *aliased_exprs(leaders=f"array_distinct({leaders_expr})")
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = lookup(df, components, ["node"], "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _generate_cross_component_pairs(buckets: DataFrame) -> DataFrame:
    """Generate the candidate pairs in each bucket that could still merge two components.

    Only nodes outside the bucket's largest component probe for matches, and only against set sizes
    within their `reach`, so pairs inside that component are never enumerated.
    """
    component_counts = buckets.groupBy("token", "component").count()
    largest_components = component_counts.groupBy("token").agg(
        *aliased_exprs(largest="max((count, component)).component")
    )
    probe_nodes = lookup(
        buckets, largest_components, ["token"], where="component <> largest"
    )
    reach_by_size = buckets.groupBy("token", *aliased_exprs(other_size="size")).agg(
        *aliased_exprs(best="max(reach)")
    )
    probes = lookup(
        probe_nodes,
        reach_by_size,
        ["token"],
        where="other_size <= reach AND size <= best",
    )
    others = _pack_as_other(buckets, "token", "size AS other_size")
    unique_pair_condition = "other.component = largest OR other.component > component"
    return _filter_candidate_pairs(
        lookup(probes, others, ["token", "other_size"], where=unique_pair_condition)
    )


class JaccardJoin:
    """Prefix index for finding near-duplicates in a DataFrame with `doc_id` and `text` columns.

    Rows are compared by text regardless of id, so repeated rows are duplicates of each other.
    Null, empty and blank texts never match. Other columns are ignored. Two distinct shingles have
    a hash collision probability of 2**-64. Increasing `counter_bits` separates rare from frequent
    shingles more accurately in a large corpus, at a cost of four bytes per counter in every task.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        n_orders: int = 3,
        counter_bits: int = 22,
    ):
        self._similarity = similarity
        self._filters = [f"prefix_{order}" for order in range(1, n_orders)]
        self._texts = docs.select(
            "doc_id", _text_key("text"), utf8("text").alias("text")
        )
        self._rows = materialize(self._describe(counter_bits))
        self._nodes = materialize(
            self._rows.where("size > 0")
            .groupBy("set_key")
            .agg(
                *aliased_exprs(
                    node="min(node)",
                    n_copies="count(*)",
                    earliest="min((doc_id IS NULL AS unnamed, doc_id, text_key))",
                )
            )
        )
        duplicate_counts = self._nodes.select("node", "n_copies")
        self._buckets = materialize(
            lookup(self._shared_tokens(), duplicate_counts, ["node"])
        )

    def _describe(self, counter_bits: int) -> DataFrame:
        """Compute each row's shingle set size, set digest, and prefix under each ordering."""
        similarity = self._similarity
        filter_cols = self._filters
        frequency_levels = compute_frequency_levels(
            self._texts, similarity, counter_bits
        )
        broadcast_levels = broadcast_model(self._texts.sparkSession, frequency_levels)
        base_fields = ["size int, set_key binary, prefix array<long>"]
        prefix_dtypes = [np.int64, *(np.int32 for _ in filter_cols)]

        @arrow_udf(
            ", ".join(base_fields + [f"{name} array<int>" for name in filter_cols])
        )
        def compute_signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in split_batches_by_size(batches):
                hash_sets = [similarity.hashes(text) for text in each_value(texts)]
                prefixes = [
                    similarity.prefixes(
                        hashes, broadcast_levels.value, len(prefix_dtypes)
                    )
                    for hashes in hash_sets
                ]
                columns = [
                    pa.array(map(len, hash_sets), pa.int32()),
                    pa.array(map(xxh3_128_digest, hash_sets), pa.binary()),
                    *map(list_array, zip(*prefixes), prefix_dtypes),
                ]
                yield pa.StructArray.from_arrays(
                    columns, ["size", "set_key", "prefix", *filter_cols]
                )

        signatures = with_struct_fields(self._texts, compute_signatures("text")).drop(
            "text"
        )
        return signatures.withColumn("node", monotonically_increasing_id())

    def _shared_tokens(self) -> DataFrame:
        """Return the prefix tokens that may produce a candidate pair, each with its set's `reach`.

        If a token is the first one two sets share, their overlap is limited to the tokens from that
        position on. `reach` is the largest set size for which that overlap meets the threshold.
        Only rare tokens are grouped to check for candidates, because the frequency counters bound
        their partition size. Frequent tokens pass through unfiltered.
        """
        percent = self._similarity.percent
        tokens = self._rows.selectExpr(
            "node", "size", "posexplode(prefix) AS (position, token)"
        )
        reach_expr = f"least((size - position) * {100 + percent}L div {percent} - size, {2**31 - 1})"
        tokens = tokens.selectExpr(
            "token", "node", "size", f"int({reach_expr}) AS reach"
        )
        is_frequent = col("token") >= 2**TOKEN_HASH_BITS
        bucket_window = Window.partitionBy(
            when(is_frequent, -1 - col("node")).otherwise(0), "token"
        )
        has_candidate = (
            (count("*").over(bucket_window) > 1)
            & (F.min("size").over(bucket_window) <= col("reach"))
            & (F.max("reach").over(bucket_window) >= col("size"))
        )
        return (
            tokens.withColumn("keep", is_frequent | has_candidate)
            .where("keep")
            .drop("keep")
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the node pairs that pass the other prefix filters and the exact Jaccard check."""
        pairs = materialize(candidates.distinct())
        filtered_pairs = _join_node_attributes(
            pairs, self._rows.select("node", *self._filters)
        )
        for name in self._filters:
            filtered_pairs = filtered_pairs.where(
                arrays_overlap(f"of_a.{name}", f"of_b.{name}")
            )
        pairs = materialize(filtered_pairs.select("a", "b"))
        if pairs.isEmpty():
            return pairs

        pair_nodes = pairs.selectExpr("explode(array(a, b)) AS node").distinct()
        node_keys = materialize(
            self._rows.select("node", "text_key").join(pair_nodes, "node")
        )
        unique_texts = prefilter_by_keys(
            self._texts.drop("doc_id"), node_keys, ["text_key"]
        ).dropDuplicates(["text_key"])
        node_texts = materialize(
            unique_texts.join(node_keys, "text_key").drop("text_key")
        )
        similarity = self._similarity

        @arrow_udf("boolean")
        def is_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            cached_shingles = lru_cache(maxsize=4)(similarity.shingles)
            text_pairs = zip(each_value(left_texts), each_value(right_texts))
            return pa.array(
                [similarity.links(*map(cached_shingles, pair)) for pair in text_pairs],
                pa.bool_(),
            )

        matches = _join_node_attributes(pairs, node_texts).where(
            is_similar("of_a.text", "of_b.text")
        )
        return materialize(matches.select("a", "b"))

    def _components(self) -> DataFrame:
        """Compute connected components, skipping already connected pairs in large buckets."""
        bucket_sizes = self._buckets.groupBy("token").count()
        hot_tokens = materialize(
            bucket_sizes.where(col("count") > CROWDED_BUCKET_NODES).select("token")
        )
        if hot_tokens.isEmpty():
            return connected_components(
                self._verified(_generate_bucket_pairs(self._buckets))
            )
        small_buckets = lookup(self._buckets, hot_tokens, ["token"], "left_anti")
        large_buckets = materialize(
            lookup(self._buckets, hot_tokens, ["token"], "left_semi")
        )
        with_leaders = lookup(
            large_buckets, _select_bucket_leaders(large_buckets), ["token"]
        )
        leader_pairs = with_leaders.selectExpr("*", "explode(leaders) AS other").where(
            "node <> other.node"
        )
        candidates = _generate_bucket_pairs(small_buckets).union(
            _filter_candidate_pairs(leader_pairs)
        )
        components = connected_components(self._verified(candidates))

        labelled = materialize(_with_component(large_buckets, components))
        cross_edges = self._verified(_generate_cross_component_pairs(labelled))
        return (
            components
            if cross_edges.isEmpty()
            else connected_components(components.union(cross_edges))
        )

    def _members(self) -> DataFrame:
        """Annotate each row with the `component_size` and `earliest` row of its component."""
        nodes = materialize(_with_component(self._nodes, self._components()))
        component_stats = nodes.groupBy("component").agg(
            *aliased_exprs(earliest="min(earliest)", component_size="sum(n_copies)")
        )
        stats_by_set = lookup(
            nodes.select("set_key", "component"), component_stats, ["component"]
        )
        rows = self._rows.select("doc_id", "text_key", "set_key", "size")
        return lookup(rows, stats_by_set, ["set_key"], "left")

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles`, `component_id` and `component_size` (in rows).

        `component_id` is the smallest id in the connected component, and is null only if every id
        in the component is null.
        """
        return self._members().selectExpr(
            "doc_id",
            "bigint(size) AS n_shingles",
            "coalesce(earliest.doc_id, doc_id) AS component_id",
            "coalesce(component_size, 1) AS component_size",
        )

    def representatives(self) -> DataFrame:
        """Map each `doc_id` to `representative_id`, the smallest id with the same shingle set."""
        rows = lookup(
            self._rows.select("doc_id", "set_key"), self._nodes, ["set_key"], "left"
        )
        return rows.selectExpr(
            "doc_id", "coalesce(earliest.doc_id, doc_id) AS representative_id"
        )

    def links(self) -> DataFrame:
        """Return every matching pair of representatives as `doc_id` and `other_id`.

        The output is quadratic in the size of a near-duplicate cluster, unlike `components`.
        """
        edges = self._verified(_generate_bucket_pairs(self._buckets))
        for side in ("a", "b"):
            doc_ids = self._nodes.selectExpr(
                f"node AS {side}", f"earliest.doc_id AS id_{side}"
            )
            edges = lookup(edges, doc_ids, [side])
        sorted_pairs = edges.selectExpr("array_sort(array(id_a, id_b)) AS ids")
        return sorted_pairs.selectExpr("ids[0] AS doc_id", "ids[1] AS other_id")

    def duplicated_texts(self) -> DataFrame:
        """Return each `text_key` in a multi-row component, with that component's `earliest` row."""
        return (
            self._members()
            .where("component_size > 1")
            .select("text_key", "earliest")
            .distinct()
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest `doc_id` in each similarity cluster.

    Null ids sort last, and ties are broken arbitrarily. Texts without words never match and are
    all kept. The schema is unchanged. Only potential duplicates are shuffled.
    """
    duplicate_keys = materialize(JaccardJoin(docs, similarity).duplicated_texts())
    keyed_docs = docs.select(_text_key("text"), struct("*").alias("source"))
    unique_docs = prefilter_by_keys(
        keyed_docs, duplicate_keys, ["text_key"], "left_anti"
    )
    candidates = lookup(
        prefilter_by_keys(keyed_docs, duplicate_keys, ["text_key"]),
        duplicate_keys,
        ["text_key"],
        "left",
    )
    is_earliest = "text_key = earliest.text_key AND source.doc_id <=> earliest.doc_id"
    retained = materialize(candidates.where(f"earliest IS NULL OR {is_earliest}"))
    false_positives = retained.where("earliest IS NULL")
    canonical_docs = retained.where("earliest IS NOT NULL").dropDuplicates(["text_key"])
    return unique_docs.select("source.*").union(
        false_positives.union(canonical_docs).select("source.*")
    )
