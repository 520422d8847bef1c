"""Near-duplicate detection using a Chosen Path set similarity join over MinHash signatures.

1. Documents with identical shingle sets are collapsed to one representative.
2. Each representative descends the trees in `chosen_paths`. Nodes with a single document are pruned.
3. Documents in large nodes are pre-clustered in overlapping blocks. This merges a huge cluster of near duplicates
   into one connected component at linear cost, and pairs within a component can then be skipped.
4. Nodes with few documents outside their largest component are compared by brute force; the rest are split again.
   At the maximum depth, all remaining nodes are compared by brute force in tiles of bounded size.
5. Comparisons use signatures. The resulting candidates are verified against the full shingle sets.

Candidate pairs are never materialized as rows. Related documents are packed into blocks, and a text is shuffled once
per block in which it has a candidate match. Tasks return only the spanning edges of the components they find.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideload.frames import Materializer, materialize, scratch_tables, union_all
from tideload.llm.arrays import (
    binary_array,
    flat_bytes,
    owners,
    chunk_by_weight,
    concat_ranges,
    run_offsets,
    mix64,
)
from tideload.llm.batches import Columns, with_arrow_columns, flat_map, flat_map_groups
from tideload.llm.chosen_paths import FIRST_LEVELS, ChosenPathForest
from tideload.llm.components import connected_components, local_connected_components
from tideload.llm.lookups import (
    get_unambiguous_texts,
    filter_duplicate_keys,
    join_to_documents,
    join_lookup,
    with_group_size,
    exclude_documents,
)
from tideload.llm.shingles import SIGNATURE_TOKENS, ShingleSets

# Approximate maximum number of shingles per block, so blocks of long texts hold fewer documents.
BLOCK_SHINGLES = 500_000

_PAIR_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if the Jaccard similarity of their `shingle_words`-word shingles is at least `threshold`.

    Words are split on ASCII whitespace, with A-Z lowercased. `recall` is the minimum probability of finding a match.
    `leaf_size`, the document limit for brute-force comparison, is only a performance setting.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    leaf_size: int = 256

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and min(self.shingle_words, self.leaf_size) >= 1
        ):
            raise ValueError(f"Out of range: {self}")


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the smallest id in the connected component) and `kept` to every document.

    A text shorter than the shingle width counts as one shingle. Null or blank texts have no shingles and never
    match, nor do rows with a null or ambiguous id. Duplicate rows get the same result.
    """
    joined_df = join_to_documents(
        docs.drop("kept"), _find_duplicate_ids(docs, similarity), "left"
    )
    counted_df = with_arrow_columns(
        joined_df,
        partial(_shingle_set_sizes, width=similarity.shingle_words),
        "n_shingles bigint",
    )
    component_id = F.coalesce("component_id", "doc_id")
    return counted_df.withColumns(
        {"component_id": component_id, "kept": component_id.eqNullSafe(F.col("doc_id"))}
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that `find_near_duplicates` keeps, with their original columns and no duplicate rows."""
    return exclude_documents(docs, _find_duplicate_ids(docs, similarity))


def _find_duplicate_ids(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return `doc_id` and `component_id` for documents whose id is not the smallest in their component."""
    with scratch_tables(docs.sparkSession) as persist:
        texts = get_unambiguous_texts(docs, persist)
        schema = "n_shingles bigint, digest binary, signature binary"
        sketches = with_arrow_columns(
            texts,
            partial(_compute_sketches, width=similarity.shingle_words),
            schema,
            portion=1 << 20,
        )
        sketches = persist(sketches.drop("text").where(F.col("n_shingles") > 0))

        sketches = persist(
            with_group_size(sketches, ["digest"], twin=F.min("doc_id")).drop(
                "digest", "group_size"
            )
        )
        is_representative = F.col("doc_id") == F.col("twin")
        components = _SimilarityJoin(
            texts, sketches.where(is_representative).drop("twin"), similarity, persist
        ).components()

        duplicates = sketches.where(~is_representative).select("doc_id", "twin")
        duplicate_components = join_lookup(
            duplicates, components.withColumnRenamed("doc_id", "twin"), ["twin"], "left"
        )
        duplicate_components = duplicate_components.select(
            "doc_id", F.coalesce("component_id", "twin").alias("component_id")
        )
        return materialize(components.unionByName(duplicate_components))


class _SimilarityJoin:
    """A similarity self-join over `sketches`, whose shingle sets must be distinct."""

    def __init__(
        self,
        texts: DataFrame,
        sketches: DataFrame,
        similarity: SimilarityConfig,
        keep: Materializer,
    ):
        self.texts = texts
        self.sketches = sketches
        self.similarity = similarity
        self.keep = keep
        self.leaf_size = similarity.leaf_size
        self.forest = ChosenPathForest.for_recall(
            similarity.recall, similarity.threshold, sketches.count(), self.leaf_size
        )

    def components(self) -> DataFrame:
        persist = self.keep
        roots = F.sequence(F.lit(1).cast("bigint"), F.lit(self.forest.trees))
        node_assignments = persist(
            self._descend(self.sketches.withColumn("nodes", roots), FIRST_LEVELS)
        )
        members = persist(
            filter_duplicate_keys(node_assignments, ["node"], home=F.min("doc_id"))
        )

        # `home` is the blocking key: the smallest id in any of a document's nodes. Near duplicates usually share it.
        in_large_node = (F.max("group_size") > self.leaf_size).alias("in_large_node")
        blocking_keys = members.groupBy("doc_id").agg(
            F.min("home").alias("home"), in_large_node
        )
        candidates = persist(blocking_keys.join(self.sketches.hint("merge"), "doc_id"))
        initial_components = self._link_families(candidates.where("in_large_node"))

        candidates = join_lookup(
            candidates, initial_components, how="left"
        ).withColumns(
            {
                "in_family": F.col("component_id").isNotNull(),
                "component_id": F.coalesce("component_id", "doc_id"),
            }
        )
        with_block_counts = self._with_block_count(
            persist(candidates), ["home", "in_family"]
        )
        block = _block(["home", "in_family"], 0).alias("block")
        candidates = persist(
            with_block_counts.select(
                "doc_id", "component_id", "n_shingles", "signature", block
            )
        )

        leaves = union_all(self._leaves(members.select("node", "doc_id"), candidates))
        edges = self._confirm(self._likely_partners(leaves, candidates))
        return connected_components(initial_components.unionByName(edges), persist)

    def _descend(self, docs: DataFrame, levels: int) -> DataFrame:
        """Return `node` and `doc_id` after descending `levels` levels from each document's `nodes`."""
        compute = partial(_descend_forest, forest=self.forest, levels=levels)
        input_df = docs.select("doc_id", "signature", "nodes")
        return flat_map(
            input_df,
            compute,
            "node bigint, doc_id bigint",
            payload="nodes",
            portion=1 << 16,
        )

    def _with_block_count(self, docs: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add `n_blocks`, the number of size-limited blocks needed for the documents sharing the same keys."""
        blocks_needed = F.greatest(
            F.count("*") / self.leaf_size, F.sum("n_shingles") / BLOCK_SHINGLES
        )
        counts = docs.groupBy(*keys).agg(F.ceil(blocks_needed).alias("n_blocks"))
        return join_lookup(docs, self.keep(counts), keys)

    def _link_families(self, docs: DataFrame) -> DataFrame:
        """Pre-cluster documents by assigning each to two random blocks of its blocking key, so the blocks overlap."""
        if docs.isEmpty():
            return docs.select("doc_id", F.col("doc_id").alias("component_id")).limit(0)
        with_block_counts = self._with_block_count(
            docs.select("doc_id", "home", "n_shingles"), ["home"]
        )
        groups = F.array_distinct(F.array(_block(["home"], 0), _block(["home"], 1)))
        edges = self._confirm(
            with_block_counts.select(F.explode(groups).alias("group"), "doc_id")
        )
        return connected_components(edges, self.keep)

    def _leaves(self, members: DataFrame, candidates: DataFrame) -> Iterator[DataFrame]:
        """Yield the members of leaf nodes that contain more than one component.

        Each row also carries its node's largest component and the member counts inside and outside that component.
        """
        labels = candidates.select("doc_id", "component_id")
        for levels in [*self.forest.later_steps(), 0]:
            members = self.keep(join_lookup(members, labels))
            node_stats = members.groupBy("node", "component_id").count().groupBy("node")
            node_stats = node_stats.agg(
                F.max_by("component_id", "count").alias("largest"),
                F.max("count").alias("n_inside"),
                (F.sum("count") - F.max("count")).alias("n_outside"),
            )
            node_stats = self.keep(node_stats.where(F.col("n_outside") > 0))
            members = join_lookup(members, node_stats, ["node"])
            is_large = F.col("n_outside") > self.leaf_size
            if not levels or node_stats.where(is_large).isEmpty():
                yield members
                return
            members = self.keep(members)
            yield members.where(~is_large)
            to_split = members.where(is_large).select(
                "doc_id", F.array("node").alias("nodes")
            )
            members = self._descend(
                join_lookup(to_split, candidates.select("doc_id", "signature")), levels
            )

    def _likely_partners(self, leaves: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return `group` and `doc_id` such that any two members of a leaf with similar signatures share a group.

        Each leaf is split into buckets, with those outside its largest component numbered first. Every pair of
        buckets forms a tile unless both are inside that component, so a small leaf is a single tile.
        """
        n_outer_buckets, n_inner_buckets = (
            F.ceil(F.col(name) / self.leaf_size) for name in ("n_outside", "n_inside")
        )
        in_largest = F.col("component_id") == F.col("largest")
        doc_hash = F.xxhash64("doc_id")
        bucket = F.when(
            in_largest, n_outer_buckets + F.pmod(doc_hash, n_inner_buckets)
        ).otherwise(F.pmod(doc_hash, n_outer_buckets))
        last_bucket = (
            F.when(in_largest, n_outer_buckets).otherwise(
                n_outer_buckets + n_inner_buckets
            )
            - 1
        )
        other_buckets = F.explode(
            F.array_remove(F.sequence(F.lit(0).cast("bigint"), last_bucket), bucket)
        )
        tile = F.xxhash64(
            "node", F.least("own", "other"), F.greatest("own", "other")
        ).alias("tile")
        tiles = leaves.select(
            "node", "doc_id", bucket.alias("own"), other_buckets.alias("other")
        ).select(tile, "doc_id")
        matches = flat_map_groups(
            join_lookup(tiles, candidates),
            "tile",
            ["component_id"],
            partial(_compare_signatures, forest=self.forest),
            "group bigint, doc_ids array<bigint>",
            payload="signature",
        )
        groups = matches.groupBy("group").agg(
            F.array_distinct(F.flatten(F.collect_list("doc_ids"))).alias("doc_ids")
        )
        return groups.select("group", F.explode("doc_ids").alias("doc_id"))

    def _confirm(self, members: DataFrame) -> DataFrame:
        """Return the spanning edges of the components within each `group`, using exact Jaccard similarity."""
        texts = join_to_documents(self.texts, self.keep(members), "inner")
        threshold = Fraction(self.similarity.threshold).limit_denominator(1_000_000)
        compute = partial(
            _spanning_links, width=self.similarity.shingle_words, threshold=threshold
        )
        return flat_map_groups(
            texts, "group", ["doc_id"], compute, "doc_id bigint, component_id bigint"
        )


def _block(keys: Sequence[str], seed: int) -> Column:
    return F.xxhash64(*keys, F.pmod(F.xxhash64("doc_id", F.lit(seed)), "n_blocks"))


def _shingle_set_sizes(texts: pa.Array, width: int) -> Columns:
    return [ShingleSets.of(texts, width).sizes]


def _compute_sketches(texts: pa.Array, width: int) -> Columns:
    shingle_sets = ShingleSets.of(texts, width)
    packed = shingle_sets.signatures().view(np.uint8)
    return (
        shingle_sets.sizes,
        shingle_sets.digests(),
        binary_array(packed, np.arange(len(packed) + 1) * packed.shape[1]),
    )


def _unpack_signatures(batch: pa.RecordBatch) -> np.ndarray:
    return (
        flat_bytes(batch["signature"])[0].view(np.uint16).reshape(-1, SIGNATURE_TOKENS)
    )


def _descend_forest(
    batch: pa.RecordBatch, forest: ChosenPathForest, levels: int
) -> Iterator[Columns]:
    rows = owners(batch["nodes"].value_lengths().to_numpy())
    nodes, rows = forest.descend(
        batch["nodes"].flatten().to_numpy(), rows, _unpack_signatures(batch), levels
    )
    yield nodes, batch["doc_id"].to_numpy()[rows]


def _compare_signatures(
    batch: pa.RecordBatch, forest: ChosenPathForest
) -> Iterator[Columns]:
    """Compare all cross-component document pairs in each tile. Each output group represents a pair of blocks."""
    tile, component, size = (
        batch[name].to_numpy() for name in ("tile", "component_id", "n_shingles")
    )
    blocks, block_idx = np.unique(
        batch["block"].to_numpy().view(np.uint64), return_inverse=True
    )
    signatures = _unpack_signatures(batch)
    tile_end, component_end = (
        np.repeat(offsets[1:], np.diff(offsets))
        for offsets in (run_offsets(tile), run_offsets(tile, component))
    )
    pair_counts = tile_end - component_end
    row_block_keys = []
    for chunk in chunk_by_weight(pair_counts, _PAIR_BATCH_SIZE):
        left = chunk.start + owners(pair_counts[chunk])
        right = concat_ranges(component_end[chunk], pair_counts[chunk])
        agreement = np.bitwise_count(
            (signatures[left] == signatures[right]).view(np.uint64)
        ).sum(axis=1)
        passes_size_filter = np.minimum(
            size[left], size[right]
        ) + 1 > forest.threshold * np.maximum(size[left], size[right])
        is_candidate = passes_size_filter & (agreement >= forest.min_agreement)
        left = left[is_candidate]
        right = right[is_candidate]
        row_block_keys.append(
            np.unique(
                np.append(left, right) * len(blocks) + block_idx[np.append(right, left)]
            )
        )

    row, other_block_idx = np.divmod(
        np.unique(np.concatenate(row_block_keys)), len(blocks)
    )
    low = blocks[np.minimum(block_idx[row], other_block_idx)]
    high = blocks[np.maximum(block_idx[row], other_block_idx)]
    members = pa.table(
        {
            "group": (mix64(low) ^ high).view(np.int64),
            "doc_id": batch["doc_id"].take(row),
        }
    )
    groups = members.group_by("group", use_threads=False).aggregate(
        [("doc_id", "distinct")]
    )
    yield groups["group"].combine_chunks(), groups["doc_id_distinct"].combine_chunks()


def _spanning_links(
    batch: pa.RecordBatch, width: int, threshold: Fraction
) -> Iterator[Columns]:
    """Within each group, yield an edge from each document to the first document of its component."""
    doc_ids = batch["doc_id"].to_numpy()
    shingle_sets = ShingleSets.of(batch["text"], width)
    offsets = run_offsets(batch["group"].to_numpy()).tolist()
    component_ids = np.empty_like(doc_ids)
    for start, stop in zip(offsets, offsets[1:]):
        group = shingle_sets.between(start, stop)
        intersection_sizes = group.intersections()
        union_sizes = group.sizes[:, None] + group.sizes - intersection_sizes
        is_match = (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )
        component_ids[start:stop] = doc_ids[
            start + local_connected_components(*np.nonzero(is_match), stop - start)
        ]
    yield doc_ids[component_ids != doc_ids], component_ids[component_ids != doc_ids]
