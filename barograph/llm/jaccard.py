"""An exact Jaccard self-join on word n-grams, and the groups of near duplicates that it links.

The method is that of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
With each set ordered rarest shingle first, two similar sets must share a shingle in their prefixes.
Sets are joined on those; length, positional and suffix filters dismiss pairs; and each pair that is
left is verified once. Two things keep the work close to linear:

- Equal sets are joined as one, and a set whose prefix no other document touches isn't joined.
- For groups, each prefix shingle first pairs its sets with one central set only. The full join then
  skips all pairs that those links connect already, which in a crowd of near copies is most.

A text without words has an empty set and links with nothing. Repeated rows link with each other.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barograph.llm.corpus import row_key
from barograph.llm.shingles import (
    SHINGLE_BITS,
    count_unique_shingles,
    with_set_digest,
    with_shingles,
)
from barograph.operators.bloom import bloom_filter_join
from barograph.operators.components import assign_connected_components
from barograph.operators.joins import salted_join
from barograph.session import Scratch, stage

SHINGLE_SIZE = 5
MIN_SIMILARITY_PERCENT = 75

_SUFFIX_FILTER_DEPTH = 2
_SIZE_CLASSES_PER_DOUBLING = 6


def group_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_SIZE,
    min_percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the lowest id in its cluster.

    Two rows are connected if the Jaccard similarity of their shingle sets is at least `min_percent`
    percent. A row with a null id is clustered like any other, but a non-null id always takes
    precedence as the `component_id`. Other columns are ignored.
    """
    return _cluster_documents(docs, width, min_percent).select(
        "key.doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_SIZE,
    min_percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep the lowest-id row of each cluster, unchanged. Rows without words are always kept."""
    clustered = _cluster_documents(docs, width, min_percent).filter("n_shingles > 0")
    key_counts = clustered.groupBy(
        "key", (F.col("key") == F.col("first")).alias("is_first")
    ).count()
    duplicate_keys = stage(
        key_counts.filter("count > 1 OR NOT is_first"), "near-duplicates"
    )
    unique_docs = bloom_filter_join(docs, row_key(), duplicate_keys, "anti")
    repeated_docs = bloom_filter_join(
        docs, row_key(), duplicate_keys.filter("is_first"), "semi"
    )
    return unique_docs.union(repeated_docs.dropDuplicates(["doc_id", "text"]))


def find_similar_pairs(
    docs: DataFrame,
    width: int = SHINGLE_SIZE,
    min_percent: int = MIN_SIMILARITY_PERCENT,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from rows to sets.

    The pairs have two `set_digest`s, as `left` and `right`, and their `jaccard`. The mapping has
    `doc_id`, `n_shingles` and `set_digest`. The number of pairs is quadratic in the number of near
    duplicates, so prefer `group_near_duplicates` if only the clusters are needed.
    """
    with Scratch(docs.sparkSession, "jaccard") as scratch:
        prefix_join = _PrefixJoin.prepare(docs, width, min_percent, scratch)
        prefixes = prefix_join.prefixes()
        indexed = _add_partner_prefix(prefixes.filter("is_indexed"))
        token_matches = salted_join(prefixes, indexed, ["token"], spread_by=["set_id"])
        pairs = prefix_join.verify(
            prefix_join.candidates(token_matches.filter(_partner_is_smaller()))
        )
        for id_col, digest_col in {"set_id": "left", "partner_set_id": "right"}.items():
            pairs = pairs.join(
                prefix_join.sets.select("set_id", "set_digest").toDF(
                    id_col, digest_col
                ),
                id_col,
            )
        members = prefix_join.members.select("key.doc_id", "n_shingles", "set_digest")
        return stage(pairs.select("left", "right", "jaccard"), "links"), stage(
            members, "members"
        )


def _cluster_documents(docs: DataFrame, width: int, min_percent: int) -> DataFrame:
    """Return each row's `key`, `n_shingles` and `first`, its cluster representative's key."""
    with Scratch(docs.sparkSession, "jaccard") as scratch:
        prefix_join = _PrefixJoin.prepare(docs, width, min_percent, scratch)
        edges = _find_spanning_edges(prefix_join, scratch)
        sets = scratch.stage(
            assign_connected_components(prefix_join.sets, "set_id", edges, ["set_id"])
        )
        representatives = scratch.stage(
            sets.groupBy("component").agg(_representative_key().alias("first"))
        )
        by_digest = sets.join(representatives, "component").select(
            "set_digest", "first"
        )
        clustered = salted_join(
            prefix_join.members, by_digest, ["set_digest"], "left", spread_by=["key"]
        )
        representative = F.coalesce("first", "key").alias("first")
        return stage(
            clustered.select("key", "n_shingles", representative),
            "near-duplicate-groups",
        )


def _representative_key() -> Column:
    return F.min_by("key", F.struct(F.isnull("key.doc_id"), "key"))


def _find_spanning_edges(prefix_join: "_PrefixJoin", scratch: Scratch) -> DataFrame:
    """Return edges between sets that give the same connected components as all similar pairs."""
    edge_cols = ["set_id", "partner_set_id"]
    prefixes = prefix_join.prefixes()

    # The set with the smallest fraction of rarer shingles is the most likely to match the others.
    centrality = F.struct(F.col("remaining") / F.col("size"), -F.col("set_id"))
    center = F.max_by(F.struct("set_id", "size", "remaining"), centrality).alias(
        "centre"
    )
    centers = (
        prefixes.filter("is_indexed")
        .groupBy("token")
        .agg(center)
        .select("token", "centre.*")
    )
    center_pairs = prefix_join.candidates(
        prefixes.join(scratch.stage(_add_partner_prefix(centers)), "token")
    )
    center_pairs = scratch.stage(center_pairs)
    nodes = prefix_join.ordered.select("set_id")
    components = assign_connected_components(
        nodes, "set_id", prefix_join.verify(center_pairs).select(*edge_cols), ["set_id"]
    )

    # For each token, skip pairs within its largest component; all other pairs must be joined.
    prefixes = scratch.stage(prefix_join.prefixes(components))
    component_sizes = prefixes.groupBy("token", "component").count().groupBy("token")
    largest = F.max_by("component", F.struct("count", "component")).alias("largest")
    cross_component_tokens = component_sizes.agg(
        largest, F.count("*").alias("groups")
    ).filter("groups > 1")
    prefixes = prefixes.join(
        scratch.stage(cross_component_tokens.drop("groups")), "token"
    )
    is_outside = F.col("component") != F.col("largest")
    prefixes = scratch.stage(
        prefixes.withColumn("is_outside", is_outside).drop("largest")
    )
    join_flags = F.explode(
        F.array_distinct(F.array(F.lit(True), ~F.col("partner_is_outside")))
    )
    indexed = _add_partner_prefix(prefixes.filter("is_indexed")).withColumn(
        "is_outside", join_flags
    )
    token_matches = salted_join(
        prefixes, indexed, ["token", "is_outside"], spread_by=["set_id"]
    )
    unconnected = token_matches.filter(
        _partner_is_smaller() & (F.col("component") != F.col("partner_component"))
    )
    unverified = prefix_join.candidates(unconnected).join(center_pairs, "pair", "anti")
    return (
        prefix_join.verify(unverified)
        .select(*edge_cols)
        .union(components.select("set_id", "component"))
    )


def _add_partner_prefix(prefixes: DataFrame) -> DataFrame:
    return prefixes.toDF(
        *[c if c == "token" else f"partner_{c}" for c in prefixes.columns]
    )


def _partner_is_smaller() -> Column:
    return F.array("partner_size", "partner_set_id") < F.array("size", "set_id")


@dataclass(frozen=True)
class _PrefixJoin:
    """The staged tables for one prefix-filtered similarity join.

    `members` holds each row's key and set digest, and `sets` the distinct sets that may have a
    match. `ordered` holds their `size` and `tokens`: the shingles shared with other sets, sorted
    rarest first.
    """

    members: DataFrame
    sets: DataFrame
    ordered: DataFrame
    percent: int

    @classmethod
    def prepare(
        cls, docs: DataFrame, width: int, min_percent: int, scratch: Scratch
    ) -> "_PrefixJoin":
        if width < 1 or not 0 < min_percent <= 100:
            raise ValueError(
                "The width must be positive, and the percentage from 1 to 100."
            )
        docs = docs.select("doc_id", "text")
        members = scratch.stage(
            with_set_digest(docs.select(row_key().alias("key"), "text"), width)
        )
        singletons = _find_singletons(docs, members, width, min_percent)
        matchable = members.filter("n_shingles > 0").join(
            singletons, F.expr("key.doc_id = doc_id"), "anti"
        )
        sets = matchable.groupBy("set_digest").agg(_representative_key().alias("key"))
        sets = scratch.stage(sets.withColumn("set_id", F.monotonically_increasing_id()))

        texts = bloom_filter_join(
            docs, row_key(), sets.select("key", "set_id"), "inner"
        )
        with Scratch(docs.sparkSession, "shingles") as shingle_scratch:
            shingled = with_shingles(texts.select("set_id", "text"), width).distinct()
            postings = shingle_scratch.stage(shingled).select(
                "set_id",
                F.size("shingles").cast("long").alias("size"),
                F.explode("shingles").alias("shingle"),
            )
            shared_shingles = shingle_scratch.stage(
                postings.groupBy("shingle").count().filter("count > 1")
            )
            frequency_bucket = F.floor(F.log2("count") * _SIZE_CLASSES_PER_DOUBLING)
            token = F.shiftleft(frequency_bucket, SHINGLE_BITS) + F.col("shingle")
            ordered = postings.join(shared_shingles, "shingle").groupBy(
                "set_id", "size"
            )
            ordered = ordered.agg(F.sort_array(F.collect_list(token)).alias("tokens"))
            ordered = ordered.filter(
                F.size("tokens").cast("long") * 100 >= min_percent * F.col("size")
            )
            return cls(members, sets, scratch.stage(ordered), min_percent)

    def prefixes(self, labels: DataFrame | None = None) -> DataFrame:
        """Return one row per set and prefix `token`, with the tokens `remaining` from that point.

        The smaller set of a pair must have the first common token within a shorter prefix, flagged
        by `is_indexed`. If given, `labels` is joined on `set_id`.
        """
        prefix_length = (
            F.size("tokens")
            - F.expr(f"({self.percent} * size + 99) div 100").cast("int")
            + 1
        )
        prefix = F.slice("tokens", 1, prefix_length)
        sets = self.ordered.withColumns({"shared": F.size("tokens"), "tokens": prefix})
        if labels is not None:
            sets = sets.join(labels, "set_id")
        exploded = sets.select("*", F.posexplode("tokens").alias("place", "token"))
        remaining = (F.col("shared") - F.col("place")).cast("long")
        is_indexed = self._suffices(remaining, 2 * F.col("size"))
        exploded = exploded.withColumns(
            {"remaining": remaining, "is_indexed": is_indexed}
        )
        return exploded.drop("tokens", "shared", "place")

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        return (100 + self.percent) * overlap >= self.percent * total_size

    def candidates(self, token_matches: DataFrame) -> DataFrame:
        """Return each distinct `pair` of sets that passes the length and positional filters."""
        sizes = F.col("size"), F.col("partner_size")
        length_filter = 100 * F.least(*sizes) >= self.percent * F.greatest(*sizes)
        positional_filter = self._suffices(
            F.least("remaining", "partner_remaining"), sizes[0] + sizes[1]
        )
        set_id = F.col("set_id")
        partner_id = F.col("partner_set_id")
        pair = F.struct(
            F.least(set_id, partner_id).alias("a"),
            F.greatest(set_id, partner_id).alias("b"),
        )
        pairs = token_matches.filter(
            (set_id != partner_id) & length_filter & positional_filter
        ).groupBy(pair.alias("pair"))
        pairs = pairs.agg(F.max(partner_id).alias("partner_set_id"))
        return pairs.withColumn(
            "set_id", F.col("pair.a") - partner_id + F.col("pair.b")
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the similarity threshold, with their `jaccard`."""
        min_percent = self.percent

        def verify_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                total_sizes = (
                    batch["size"].to_numpy() + batch["partner_size"].to_numpy()
                )
                min_overlap = -(-min_percent * total_sizes // (100 + min_percent))
                sets = _iter_memoryviews(batch["tokens"]), _iter_memoryviews(
                    batch["partner_tokens"]
                )
                overlap = np.fromiter(
                    map(overlap_if_possible, *sets, min_overlap.tolist()), np.int64
                )
                pair_ids = batch.select(["set_id", "partner_set_id"])
                jaccard = pa.array(overlap / (total_sizes - overlap))
                yield pair_ids.append_column("jaccard", jaccard).filter(
                    overlap >= min_overlap
                )

        # The partner may be a hot key. Join it last, when the rows are wide enough for skewed
        # partitions to be split.
        joined = pairs.drop("pair").join(self.ordered, "set_id")
        joined = joined.join(_add_partner_prefix(self.ordered), "partner_set_id")
        return joined.mapInArrow(
            verify_batches, "set_id long, partner_set_id long, jaccard double"
        )


def _find_singletons(
    docs: DataFrame, members: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Return ids that belong to a single row whose prefix shingles occur in no other row."""
    total_shingles = members.select(F.sum("n_shingles")).first()[0] or 0
    unique_counts = count_unique_shingles(docs, width, total_shingles)
    counts = members.selectExpr("coalesce(key.doc_id, 0) AS doc_id", "n_shingles")
    counts = counts.unionByName(unique_counts, allowMissingColumns=True).groupBy(
        "doc_id"
    )
    has_unique_prefix = 100 * F.sum("n_private") > (100 - min_percent) * F.sum(
        "n_shingles"
    )
    flagged = counts.agg(
        ((F.count("n_shingles") == 1) & has_unique_prefix).alias("is_loner")
    )
    return flagged.filter("is_loner").select("doc_id")


def _iter_memoryviews(lists: pa.ListArray) -> Iterator[memoryview]:
    values = memoryview(lists.values.to_numpy())
    offsets = lists.offsets.to_pylist()
    return (values[start:end] for start, end in zip(offsets, offsets[1:]))


def overlap_if_possible(left: Sequence[int], right: Sequence[int], needed: int) -> int:
    """Return the overlap of two sorted sets, or 0 if the suffix filter bounds it below `needed`."""
    if overlap_upper_bound(left, right, _SUFFIX_FILTER_DEPTH) < needed:
        return 0
    merged = np.sort(np.concatenate([left, right]), kind="stable")
    return np.count_nonzero(merged[1:] == merged[:-1])


def overlap_upper_bound(left: Sequence[int], right: Sequence[int], depth: int) -> int:
    """Return the suffix filter's upper bound on the overlap of two sorted sets.

    Both sets are split recursively at a pivot token, since matches cannot cross the split.
    """
    if not (depth and len(left) and len(right)):
        return min(len(left), len(right))
    left, right = (
        left[bisect_left(left, right[0]) :],
        right[bisect_left(right, left[0]) :],
    )
    if not len(right):
        return 0
    middle = len(right) // 2
    split = bisect_left(left, right[middle])
    found = split < len(left) and left[split] == right[middle]
    bound_below = overlap_upper_bound(left[:split], right[:middle], depth - 1)
    return (
        bound_below
        + found
        + overlap_upper_bound(left[split + found :], right[middle + 1 :], depth - 1)
    )
