"""A Jaccard similarity self-join on word n-grams, using an LSH forest for candidates followed by exact verification.

1. Compute each text's LSH keys and deduplicate identical texts.
2. Split the tries into subtrees at the shortest prefix the target recall can require. Most subtrees hold a single text
   and are dropped. The rest are identified by their smallest id, the anchor. Subtrees from different trees with the
   same anchor hold mostly the same texts, so they are shuffled together.
3. For hot anchors (those spanning multiple blocks), compare each text with the group's majority shingle set and with
   the anchor. Texts very close to either form a cluster whose pairs are known to match without verification, so a huge
   group of near duplicates takes linear time.
4. If an anchor still has many blocks of other texts, such as texts that share boilerplate, split it into partitions
   connected by rare shingles. No matching pair spans two partitions, and each partition gets its own anchor.
5. Split each anchor's texts into blocks of bounded size. A task takes a tile (one or two blocks), traverses the tries
   bottom-up and verifies the colliding pairs. Each pair is assigned to the one tree in which it shares its longest
   prefix, so it is verified once without materializing a table of candidate pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    flatten,
    posexplode,
    shiftrightunsigned,
    xxhash64,
)

from cardiomill.functions.arrow import to_arrow, to_numpy
from cardiomill.llm.components import find_local_roots, merge_roots
from cardiomill.llm.corpus import (
    deduplicate_by_id,
    small_batches,
    iter_text_chunks,
    coalesce_to_empty,
)
from cardiomill.llm.crowds import partition_by_similarity
from cardiomill.llm.joins import join_by_id, salted_join, exclude_documents
from cardiomill.llm.lsh_forest import LshForest
from cardiomill.llm.shingles import ShingleSets, hash_shingles, majority_digest
from cardiomill.runtime import checkpoint, ship_package

TEXTS_PER_BLOCK = 512
SHINGLES_PER_BLOCK = 400_000
# Tiling replicates a text once per partner block. Above this many blocks, counting shingles first shuffles fewer bytes.
BLOCKS_BEFORE_SPLIT = 8
MAJORITY_SAMPLE_SIZE = 16

# Maps subtree members to the `doc_id`, `copies` and `pivot` of those that belong to a cluster.
type Clustering = Callable[[DataFrame], DataFrame]


def _compute_signatures(docs: DataFrame, n: int, forest: LshForest) -> DataFrame:
    """Compute each document's content hash (`digest`), shingle count (`shingles`) and LSH `keys`."""
    ship_package(docs.sparkSession)

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            hashes, counts = hash_shingles(chunk["text"], n)
            keys = to_arrow(forest.keys(hashes, counts).view(np.int64))
            yield chunk.drop_columns("text").append_column(
                "shingles", pa.array(counts)
            ).append_column("keys", keys)

    hashed_docs = docs.selectExpr("doc_id", "unhex(sha2(text, 256)) as digest", "text")
    return hashed_docs.mapInArrow(
        add_signatures, "doc_id long, digest binary, shingles long, keys array<long>"
    )


def _assign_anchors(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` occurs more than once, and add the group's smallest `doc_id` as `anchor`."""
    groups = df.groupBy(key).agg(
        F.min("doc_id").alias("anchor"), count("*").alias("size")
    )
    return salted_join(
        df, checkpoint(groups.filter("size > 1")), key, "size", by="doc_id"
    )


def _get_subtree_members(texts: DataFrame, forest: LshForest) -> DataFrame:
    """Return one row per text and `anchor` of a shared subtree, with the `trees` in which the text has that anchor."""
    prefix = shiftrightunsigned("key", forest.bits_below(min(forest.depths())))
    leaves = texts.select("doc_id", "shingles", posexplode("keys").alias("tree", "key"))
    leaves = leaves.select(
        "doc_id", "shingles", "tree", xxhash64("tree", prefix).alias("subtree")
    )
    members = _assign_anchors(leaves, "subtree")
    return members.groupBy("doc_id", "anchor", "shingles").agg(
        collect_list("tree").alias("trees")
    )


def _links(
    tile: pa.Table, n: int, forest: LshForest
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and exact similarity of a tile's matching pairs, excluding pairs within a cluster."""
    shingle_sets = ShingleSets(tile["text"].combine_chunks(), n)
    pivots = tile["pivot"].combine_chunks()
    join_side = (
        np.arange(len(tile))
        if tile["low"][0] == tile["high"][0]
        else to_numpy(tile["block"])
    )
    cluster_ids = to_numpy(pivots.dictionary_encode().indices)
    # A text that shares only boilerplate with the others cannot reach the threshold, so prune it before the traversal.
    is_candidate = forest.similar_enough(
        np.minimum.outer(shingle_sets.shared, shingle_sets.shared),
        np.add.outer(shingle_sets.sizes, shingle_sets.sizes),
    )
    is_candidate &= np.less.outer(join_side, join_side) & np.not_equal.outer(
        cluster_ids, cluster_ids
    )
    collision_trees = forest.meeting_trees(
        to_numpy(tile["keys"]).view(np.uint64), is_candidate
    )

    trees = tile["trees"].combine_chunks()
    has_anchor = np.zeros((len(tile), forest.trees), bool)
    has_anchor[pc.list_parent_indices(trees).to_numpy(), trees.flatten().to_numpy()] = (
        True
    )
    left, right = np.nonzero(
        (collision_trees >= 0) & np.take_along_axis(has_anchor, collision_trees, axis=1)
    )
    if not len(left):
        return left, right, np.empty(0)
    overlap = shingle_sets.overlaps(left, right)
    size_sum = shingle_sets.sizes[left] + shingle_sets.sizes[right]
    is_match = forest.similar_enough(overlap, size_sum)
    return left[is_match], right[is_match], (overlap / (size_sum - overlap))[is_match]


def _is_similar_to_anchor(
    block: pa.Table, shingle_sets: ShingleSets, forest: LshForest
) -> np.ndarray:
    row_idx = np.arange(len(block))
    anchor_idx = np.full_like(
        row_idx, block["doc_id"].index(block["anchor"][0]).as_py()
    )
    return forest.similar_enough(
        shingle_sets.overlaps(anchor_idx, row_idx),
        shingle_sets.sizes[anchor_idx] + shingle_sets.sizes,
    ) | (row_idx == anchor_idx)


class _SimilaritySelfJoin:
    """Checkpointed tables shared by the join steps. A text's id is the smallest `doc_id` among its exact duplicates."""

    def __init__(
        self, docs: DataFrame, n: int, forest: LshForest, texts_per_block: int
    ):
        self._n = n
        self._forest = forest
        self._texts_per_block = texts_per_block
        docs = deduplicate_by_id(docs).select(
            col("doc_id").cast("long"), coalesce_to_empty().alias("text")
        )
        with small_batches(docs.sparkSession):
            self._signed = checkpoint(_compute_signatures(docs, n, forest))
        agg_exprs = (
            "min(doc_id) doc_id",
            "count(*) copies",
            "first(shingles) shingles",
            "first(keys) keys",
        )
        self._texts = checkpoint(
            self._signed.groupBy("digest").agg(*map(expr, agg_exprs))
        )
        self._members = checkpoint(_get_subtree_members(self._texts, forest))
        candidate_docs = join_by_id(
            docs, self._members.select("doc_id").distinct(), "left_semi"
        )
        text_metadata = self._texts.select("doc_id", "copies", "keys")
        self._contents = checkpoint(
            candidate_docs.join(text_metadata.hint("shuffle_hash"), "doc_id")
        )

    def _blocks(self, num_texts: str, num_shingles: str) -> str:
        """Return a SQL expression for the number of blocks needed for the given text and shingle counts."""
        return f"least({num_texts}, ceil(greatest({num_texts} / {self._texts_per_block}, {num_shingles} / {SHINGLES_PER_BLOCK})))"

    def _crowd_blocks(self, members: DataFrame, sample_size: int = 0) -> GroupedData:
        """Group each hot anchor's texts into blocks, replicating the anchor and about `sample_size` texts to all."""
        size_aggs = count("*").alias("size"), expr(
            f"{self._blocks('count(*)', 'sum(shingles)')} as blocks"
        )
        hot_anchors = checkpoint(
            members.groupBy("anchor").agg(*size_aggs).filter("blocks > 1")
        )
        hot_members = salted_join(
            members, hot_anchors, "anchor", "size", by="doc_id"
        ).selectExpr(
            "doc_id",
            "anchor",
            "blocks",
            f"doc_id = anchor or pmod(xxhash64(anchor, doc_id), size) < {sample_size} as votes",
        )
        block_ids_expr = "if(votes, sequence(0L, blocks - 1), array(pmod(xxhash64(doc_id, anchor), blocks)))"
        block_rows = self._contents.join(
            hot_members.hint("shuffle_hash"), "doc_id"
        ).selectExpr("*", f"explode({block_ids_expr}) block")
        return block_rows.groupBy("anchor", "block")

    def stars(self, members: DataFrame) -> DataFrame:
        """Return star clusters as `doc_id`, `copies` and `pivot`, where each text matches its pivot, a hot anchor."""
        n, forest = self._n, self._forest

        def filter_anchor_matches(block: pa.Table) -> pa.Table:
            is_match = _is_similar_to_anchor(
                block, ShingleSets(block["text"].combine_chunks(), n), forest
            )
            return block.select(["doc_id", "copies", "anchor"]).filter(is_match)

        matches = self._crowd_blocks(members).applyInArrow(
            filter_anchor_matches, "doc_id long, copies long, anchor long"
        )
        return checkpoint(
            matches.groupBy("doc_id", "copies").agg(F.min("anchor").alias("pivot"))
        )

    def cliques(self, members: DataFrame) -> DataFrame:
        """Return clusters in which all pairs match because each text is within half the maximum distance of a centre.

        Texts generated from a template are far closer to the template than to each other. The preferred centre is
        therefore the set of shingles found in most of a hot anchor's sampled texts, which is the same under most of the
        group's anchors. The fallback is the anchor. A text close to several centres joins the one with the most texts.
        """
        n = self._n
        strict_forest = replace(
            self._forest, threshold=(1 + self._forest.threshold) / 2
        )

        def assign_centres(block: pa.Table) -> pa.Table:
            texts = block["text"].combine_chunks()
            is_sampled = to_numpy(block["votes"])
            shingle_sets = ShingleSets(texts, n)
            majority_size, overlaps = shingle_sets.majority(is_sampled)
            near_majority = strict_forest.similar_enough(
                overlaps, majority_size + shingle_sets.sizes
            )
            centres = (
                majority_digest(texts.filter(is_sampled), n),
                b"%d" % block["anchor"][0].as_py(),
            )
            assigned = block.select(["doc_id", "copies"]).append_column(
                "centre", pc.if_else(near_majority, *centres)
            )
            return assigned.filter(
                near_majority
                | _is_similar_to_anchor(block, shingle_sets, strict_forest)
            )

        candidates = self._crowd_blocks(members, MAJORITY_SAMPLE_SIZE).applyInArrow(
            assign_centres, "doc_id long, copies long, centre binary"
        )
        candidates = checkpoint(candidates.distinct())
        with_counts = salted_join(
            candidates,
            checkpoint(candidates.groupBy("centre").count()),
            "centre",
            "count",
            by="doc_id",
        )
        best_centres = checkpoint(
            with_counts.groupBy("doc_id", "copies").agg(
                expr("max(struct(count, centre)).centre centre")
            )
        )
        return checkpoint(
            _assign_anchors(best_centres, "centre").selectExpr(
                "doc_id", "copies", "anchor as pivot"
            )
        )

    def _layout(self, members: DataFrame) -> DataFrame:
        """Return each anchor's `size`, largest cluster (`core`), and block counts `inside` and `outside` the core."""
        cluster_sizes = members.groupBy("anchor", "pivot").agg(
            expr("count(*) texts"), expr("sum(shingles) shingles")
        )
        anchors = cluster_sizes.groupBy("anchor").agg(
            expr("sum(texts) as size"),
            expr("sum(shingles) as total"),
            expr(
                "max(if(pivot is null, null, struct(texts, shingles, pivot))) as core"
            ),
        )
        anchors = anchors.selectExpr(
            "anchor",
            "size",
            "core.pivot as core",
            f"{self._blocks('nvl(core.texts, 0)', 'nvl(core.shingles, 0)')} as inside",
            f"{self._blocks('(size - nvl(core.texts, 0))', '(total - nvl(core.shingles, 0))')} as outside",
        )
        return checkpoint(anchors)

    def _split(self, oversized_anchors: DataFrame) -> DataFrame:
        """Return all members, re-anchoring those of `oversized_anchors` to the smallest id in their partition.

        Members that share a partition with no other text are dropped.
        """
        columns = self._members.columns
        flagged = checkpoint(
            salted_join(
                self._members,
                oversized_anchors,
                "anchor",
                "size",
                by="doc_id",
                how="left",
            )
        )
        to_split = flagged.filter("size is not null")
        texts = join_by_id(
            self._contents, to_split.select("doc_id").distinct(), "left_semi"
        )
        partitioned = to_split.join(
            partition_by_similarity(texts, self._n, self._forest.threshold), "doc_id"
        )
        partitioned = checkpoint(
            partitioned.select(
                "doc_id", "shingles", "trees", xxhash64("anchor", "part").alias("part")
            )
        )
        members = (
            flagged.filter("size is null")
            .select(columns)
            .union(_assign_anchors(partitioned, "part").select(columns))
        )
        trees = flatten(collect_list("trees")).alias("trees")
        return checkpoint(members.groupBy("doc_id", "anchor", "shingles").agg(trees))

    def _arrange(self, find_clusters: Clustering) -> tuple[GroupedData, DataFrame]:
        """Return the tiles and clusters that together cover every matching pair exactly once."""

        def build_layout(members: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
            clustered = find_clusters(members)
            members = members.join(
                clustered.select("doc_id", "pivot"), "doc_id", "left"
            )
            return members, self._layout(members), clustered

        members, layout, clustered = build_layout(self._members)
        oversized_anchors = layout.filter(col("outside") > BLOCKS_BEFORE_SPLIT).select(
            "anchor", "size"
        )
        if oversized_anchors.count():
            members, layout, clustered = build_layout(self._split(oversized_anchors))
        return self._tiles(members, layout), clustered

    def _tiles(self, members: DataFrame, layout: DataFrame) -> GroupedData:
        """Group members into tiles. Blocks inside an anchor's largest cluster are paired only with those outside it."""
        assignments = salted_join(
            members, layout, "anchor", "size", by="doc_id"
        ).filter("outside > 0")
        hash_expr = "xxhash64(doc_id, anchor)"
        assignments = assignments.selectExpr(
            "doc_id",
            "anchor",
            "trees",
            "pivot",
            f"if(pivot = core, outside + pmod({hash_expr}, inside), pmod({hash_expr}, outside)) as block",
            "if(pivot = core, outside, outside + inside) as partners",
        )
        tile_rows = self._contents.join(assignments.hint("shuffle_hash"), "doc_id")
        tile_rows = tile_rows.selectExpr(
            "*", "explode(sequence(0L, partners - 1)) as partner"
        )
        tile_rows = tile_rows.selectExpr(
            "*", "least(block, partner) as low", "greatest(block, partner) as high"
        )
        return tile_rows.drop("partners", "partner").groupBy("anchor", "low", "high")

    def pairs(self) -> DataFrame:
        n, forest = self._n, self._forest

        def find_tile_pairs(tile: pa.Table) -> pa.Table:
            left, right, similarity = _links(tile, n, forest)
            ids = np.sort(to_numpy(tile["doc_id"])[np.stack([left, right])], axis=0)
            return pa.table(
                {"left_id": ids[0], "right_id": ids[1], "similarity": similarity}
            )

        tiles, _ = self._arrange(
            lambda members: members.selectExpr("doc_id", "anchor as pivot").limit(0)
        )
        return tiles.applyInArrow(
            find_tile_pairs, "left_id long, right_id long, similarity double"
        )

    def _local_links(self, find_clusters: Clustering) -> DataFrame:
        """Return rows of a text (`node`), a `root` it is connected to, and a partial match count (`links`).

        The count includes every exact duplicate of the other texts that it matches.
        """
        n, forest = self._n, self._forest

        def find_tile_components(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("doc_id")
            left, right, _ = _links(tile, n, forest)
            ids = to_numpy(tile["doc_id"])
            copies = to_numpy(tile["copies"])
            degrees = np.bincount(left, copies[right], len(ids)) + np.bincount(
                right, copies[left], len(ids)
            )
            roots = ids[find_local_roots(len(ids), left, right)]
            has_match = degrees > 0
            return pa.table(
                {
                    "node": ids[has_match],
                    "root": roots[has_match],
                    "links": degrees[has_match].astype(np.int64),
                }
            )

        tiles, clustered = self._arrange(find_clusters)
        cluster_sizes = checkpoint(
            clustered.groupBy("pivot").agg(
                expr("count(*) size"), expr("sum(copies) documents")
            )
        )
        cluster_members = salted_join(
            clustered, cluster_sizes, "pivot", "size", by="doc_id"
        )
        return (
            tiles.applyInArrow(find_tile_components, "node long, root long, links long")
            .union(cluster_members.selectExpr("doc_id", "pivot", "documents - copies"))
            .union(cluster_sizes.selectExpr("pivot as node", "pivot", "0L"))
        )

    def classes(self, find_clusters: Clustering) -> DataFrame:
        """Return each document's `class_id` and `n_links`. All pairs within a cluster count toward `n_links`."""
        with small_batches(self._texts.sparkSession):
            edges = checkpoint(self._local_links(find_clusters))
        components = merge_roots(edges).join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node"
        )
        classes = self._texts.selectExpr("doc_id as node", "digest", "copies").join(
            components, "node", "left"
        )
        classes = classes.selectExpr(
            "digest",
            "copies",
            "coalesce(root, node) as class_id",
            "coalesce(links, 0) + copies - 1 as n_links",
        )
        digests = self._signed.select("doc_id", "digest")
        classes = checkpoint(classes.filter("n_links > 0"))
        joined = salted_join(
            digests, classes, "digest", "copies", by="doc_id", how="left"
        )
        return joined.selectExpr(
            "doc_id",
            "coalesce(class_id, doc_id) as class_id",
            "coalesce(n_links, 0L) as n_links",
        )


def cluster_near_duplicates(
    docs: DataFrame,
    n: int = 5,
    forest: LshForest = LshForest(),
    texts_per_block: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Return each document's `doc_id`, `class_id` (smallest id in its connected component) and match count `n_links`.

    Two documents match if the Jaccard similarity of their lower-cased word `n`-grams is at least the forest's
    threshold; exact duplicates also match. There are no false positives, and no match is dropped because a group is
    large. Texts within half the maximum distance of a common centre all match each other by the triangle inequality.

    A text with fewer than `n` words is a single shingle, and null, empty and blank texts are treated as equal. Texts
    are never truncated. Rows are deduplicated by id, and rows with a null id are dropped. Empty input returns no rows.
    Other columns are ignored.
    """
    self_join = _SimilaritySelfJoin(docs, n, forest, texts_per_block)
    return self_join.classes(self_join.cliques)


def drop_near_duplicates(
    docs: DataFrame,
    n: int = 5,
    forest: LshForest = LshForest(),
    texts_per_block: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Keep one row per `cluster_near_duplicates` class: the document with the smallest id, with all its columns.

    Match counts are not needed here, so every text that matches a pivot can join that pivot's cluster.
    """
    self_join = _SimilaritySelfJoin(docs, n, forest, texts_per_block)
    return exclude_documents(
        deduplicate_by_id(docs),
        self_join.classes(self_join.stars).filter("doc_id != class_id"),
    )


def find_similar_pairs(
    docs: DataFrame,
    n: int = 5,
    forest: LshForest = LshForest(),
    texts_per_block: int = TEXTS_PER_BLOCK,
) -> DataFrame:
    """Return one row per matching pair of distinct texts, with `left_id` < `right_id` and their exact `similarity`.

    A text is identified by the smallest id among its exact duplicates. Edge cases are handled as in
    `cluster_near_duplicates`, which is preferable when large groups of near duplicates would produce too many pairs.
    """
    return _SimilaritySelfJoin(docs, n, forest, texts_per_block).pairs()
