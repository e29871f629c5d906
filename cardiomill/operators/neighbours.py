"""Nearest-neighbour search between two tables of feature vectors that may have missing values.

Both sides are split into blocks of bounded size, and each task compares one query block with one donor block (a tile)
using matrix multiplication. Tasks emit only the top k donors, so the full cross join is never materialised.

Distance is the root mean squared difference over the columns present in both rows; rows with no columns in common are
not neighbours. The result has one row per query `id` and requested slot `j`, with its `donors` sorted by distance and
then id. Slots with no eligible donor are omitted.

If the donors have a `fold` column, each list entry includes it, and the list holds the nearest 2k donors with at most
k per fold. After excluding any one fold, the first k remaining entries are the k nearest, so a single search can be
reused for every cross-validation split.
"""

from __future__ import annotations

import itertools
import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, expr, lit
from pyspark.sql.types import ArrayType

from cardiomill.functions.arrow import apply_matrix_udf, to_arrow, to_numpy
from cardiomill.functions.distances import DonorBlock, NearestNeighbourAccumulator
from cardiomill.functions.expressions import array_literal, uniform
from cardiomill.operators.columns import get_num_features
from cardiomill.operators.pivots import VoronoiCells, Pivots
from cardiomill.runtime import (
    checkpoint,
    fits_broadcast,
    prepare_session,
    prepare_worker,
    ship_package,
    get_parallelism,
)

logger = logging.getLogger(__name__)

BLOCK_CELLS = 1 << 22
# Below this many comparisons, the overhead of an extra task outweighs the gain in parallelism.
MIN_PAIRS_PER_TASK = 1 << 21
MAX_TASKS = 100_000
# Donor sample used to choose pivots and each query's initial search radius. It affects pruning, not the result.
SAMPLE_FRACTION = 1 / 8
MAX_SAMPLE_CELLS = 1 << 21
QUERIES_PER_MATMUL = 128
# Maximum average replication factor for tiling. The block nested-loop fallback writes each row this many times:
# once to repartition it and once to checkpoint its block.
MAX_COPIES = 2
# Number of donor partitions in the block nested-loop search. Each produces one list per query and slot.
STRANDS = 2
# Per bucket search task: the maximum number of donor blocks held in memory and of query blocks streamed.
REGION_BLOCKS, STREAMED_BLOCKS = 2, 4
ROUTE_COLUMN_TYPES = {
    "farthest": "double",
    "home": "bigint",
    "reach": "binary",
    "visits": "array<struct<block int, pairs bigint>>",
}

# Maps a query block and a donor block to a boolean mask of the slots `j` that each query needs neighbours for,
# and a matrix of each donor's value per slot, with NaN where the donor is not eligible.
SlotFunction = Callable[[pa.Table, pa.Table], tuple[np.ndarray, np.ndarray]]


def missing_cells(
    queries: pa.Table, donors: pa.Table, fillable: np.ndarray | bool = True
) -> tuple[np.ndarray, ...]:
    """Return the slots for imputation: a mask of each query's missing fillable columns, and the donors' values."""
    return np.isnan(to_numpy(queries["features"])) & fillable, to_numpy(
        donors["features"]
    )


def drop_excess_duplicates(donors: DataFrame, k: int) -> DataFrame:
    """Keep the k lowest ids among rows that differ only in `id`. The rest can never be among the k nearest.

    Row hashes are counted first, so only rows whose hash occurs more than k times are shuffled for comparison.
    """
    dedup_columns = ", ".join(name for name in donors.columns if name != "id")
    hashed_df = donors.withColumn("digest", expr(f"xxhash64({dedup_columns})"))

    def keep_lowest_ids(df: DataFrame) -> DataFrame:
        row_number = expr(
            f"row_number() over (partition by digest, {dedup_columns} order by id)"
        )
        return (
            df.withColumn("copy", row_number)
            .filter(f"copy <= {k}")
            .select(donors.columns)
        )

    frequent_hashes = checkpoint(
        hashed_df.groupBy("digest").count().filter(f"count > {k}").select("digest")
    )
    if frequent_hashes.isEmpty():
        return donors
    if not fits_broadcast(frequent_hashes):
        return keep_lowest_ids(hashed_df)
    rare_df, frequent_df = (
        hashed_df.join(broadcast(frequent_hashes), "digest", how)
        for how in ("left_anti", "left_semi")
    )
    return rare_df.select(donors.columns).union(keep_lowest_ids(frequent_df))


@dataclass(frozen=True)
class _QueryRouter:
    """Routes queries to the donor blocks that may hold their neighbours. `blocks` maps each cell to its block."""

    sample: pa.Table
    cells: VoronoiCells
    blocks: np.ndarray
    k: int
    slots: SlotFunction

    def route(self, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Add the search radius `farthest`, own cell `home`, candidate cell bitmask `reach` and block list `visits`."""
        vectors = to_numpy(queries["features"])
        radii = self._farthest(queries)
        block_starts = np.flatnonzero(np.diff(self.blocks, prepend=-1))
        for start in range(0, len(vectors), QUERIES_PER_MATMUL):
            chunk = slice(start, start + QUERIES_PER_MATMUL)
            cell_mask = self.cells.lower_bounds(vectors[chunk]) <= radii[chunk, None]
            pair_counts = np.add.reduceat(
                cell_mask * self.cells.sizes, block_starts, axis=1
            )
            visits = _to_struct_lists(
                pair_counts > 0,
                block=np.indices(pair_counts.shape, np.int32)[1],
                pairs=pair_counts,
            )
            route_arrays = (
                radii[chunk],
                self.cells.pivots.cells_of(vectors[chunk]),
                np.packbits(cell_mask, axis=1),
            )
            columns = [*queries[chunk].columns, *map(to_arrow, route_arrays), visits]
            yield pa.record_batch(columns, [*queries.column_names, *ROUTE_COLUMN_TYPES])

    def _farthest(self, queries: pa.RecordBatch) -> np.ndarray:
        """Bound each query's search radius by its last neighbour in the sample, or infinity if there are too few."""
        if len(self.sample) < 2 * self.k:
            return np.full(len(queries), np.inf)
        vectors, (slot_mask, donor_values) = to_numpy(queries["features"]), self.slots(
            queries, self.sample
        )
        block = _build_donor_block(self.sample, donor_values)
        radii = np.zeros(len(queries))
        for start in range(0, len(vectors), QUERIES_PER_MATMUL):
            chunk = slice(start, start + QUERIES_PER_MATMUL)
            row_idx, slot_idx = np.nonzero(slot_mask[chunk])
            np.maximum.at(
                radii[chunk],
                row_idx,
                block.nearest(vectors[chunk], row_idx, slot_idx, self.k)[1][:, -1],
            )
        return radii


class ExactSearch:
    """Exact k-nearest-neighbour search that uses the same planning logic for any input size.

    Donors are grouped into cells around pivots, and adjacent cells into blocks. A query is routed only to blocks with
    a cell that its distance bound cannot prune, and each task skips the cells that no query in a batch needs.
    `all_pairs` counts all query-donor pairs, `tiled_pairs` those that share a task, and `open_pairs` those not pruned.

    Pruning removes almost all pairs when the data has low intrinsic dimensionality. With dozens of dimensions it
    removes few, and compute grows with the product of the two table sizes. Disk usage does not: instead of replicating
    blocks across many tiles, the search checkpoints them once and each task streams donor blocks against its queries.
    """

    def __init__(
        self,
        queries: DataFrame,
        donors: DataFrame,
        k: int,
        slots: SlotFunction = missing_cells,
        block_cells: int = BLOCK_CELLS,
    ):
        self._k = k
        self._slots = slots
        self._block_rows = _block_rows(donors, block_cells)
        n_donors = donors.count()
        n_features = get_num_features(donors)
        max_sample_rows = _block_rows(donors, MAX_SAMPLE_CELLS)
        fraction = min(SAMPLE_FRACTION, max_sample_rows / max(n_donors, 1))
        sample = (
            donors.filter(expr(uniform(0, "id")) < fraction)
            .limit(max_sample_rows)
            .toArrow()
        )
        pivots = Pivots.of(
            to_numpy(sample["features"]) if len(sample) else np.empty((0, n_features))
        )
        self._donors = checkpoint(
            donors.withColumn(
                "cell", apply_matrix_udf(pivots.cells_of, "bigint", "features")
            )
        )
        cells = VoronoiCells.of(pivots, self._donors)
        self._blocks = np.unique(
            np.maximum(cells.sizes.cumsum() - 1, 0) // self._block_rows,
            return_inverse=True,
        )[1]
        router = queries.sparkSession.sparkContext.broadcast(
            _QueryRouter(sample, cells, self._blocks, k, slots)
        )

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            prepare_worker()
            return (
                chunk
                for batch in batches
                if batch.num_rows
                for chunk in router.value.route(batch)
            )

        routed_schema = queries.withColumns(
            {name: lit(None).cast(dtype) for name, dtype in ROUTE_COLUMN_TYPES.items()}
        ).schema
        self._queries = checkpoint(queries.mapInArrow(route_batches, routed_schema))
        # Prepend a sentinel block -1 so that the same pass also counts the queries.
        visits_df = self._queries.selectExpr(
            "inline(array_prepend(visits, named_struct('block', -1, 'pairs', 0L)))"
        )
        totals = np.zeros((self._blocks[-1] + 2, 2))
        for block, *sums in (
            visits_df.groupBy("block")
            .agg(F.count("*"), expr("sum(double(pairs))"))
            .collect()
        ):
            totals[block] = sums
        self._asking, self._giving = totals[:-1, 0], np.bincount(
            self._blocks, cells.sizes
        )
        self._n_queries = totals[-1, 0]
        self.all_pairs = self._n_queries * n_donors
        self.open_pairs = totals[:, 1].sum()
        self.tiled_pairs = self._asking @ self._giving
        logger.info(
            "of %d pairs, %d are tiled and %d stay open",
            self.all_pairs,
            self.tiled_pairs,
            self.open_pairs,
        )

    def neighbours(self) -> DataFrame:
        """Return the neighbour lists. Skewed blocks, such as large groups of similar donors, are split by id hash."""
        parallelism = get_parallelism(self._queries.sparkSession)
        donor_splits = np.ceil(self._giving / self._block_rows).astype(int)
        shuffled_rows = self._asking @ donor_splits + self._giving @ np.ceil(
            self._asking / self._block_rows
        )
        if shuffled_rows > MAX_COPIES * (self._n_queries + self._giving.sum()):
            return self._swept(donor_splits, parallelism)
        target_tasks = (
            self._asking
            * self._giving
            / max(self.tiled_pairs / parallelism, MIN_PAIRS_PER_TASK)
        )
        query_splits = np.maximum(
            np.ceil(self._asking / self._block_rows),
            target_tasks // np.maximum(donor_splits, 1),
        )
        # Use at least two tasks, even when there is only one donor block.
        query_splits = np.maximum(query_splits.astype(int), 2 // len(donor_splits))
        *tile_offsets, n_tiles = np.append(0, np.cumsum(query_splits * donor_splits))
        *split_exprs, offset_expr = (
            f"{array_literal(values, 'int')}[block]"
            for values in (query_splits, donor_splits, tile_offsets)
        )
        queries = self._queries.withColumn("block", explode("visits.block")).drop(
            "visits"
        )
        donors = self._donors.withColumn(
            "block", expr(f"{array_literal(self._blocks, 'int')}[cell]")
        )
        n_tasks = int(np.clip(n_tiles, 1, MAX_TASKS))
        tile_id = expr(f"tile + {offset_expr}")
        sides = _replicate_to_tiles(
            queries, donors.filter(f"{split_exprs[0]} > 0"), *split_exprs
        )
        sides = (
            side.withColumn("tile", tile_id).repartitionById(n_tasks, "tile")
            for side in sides
        )
        neighbours_df = _search(*sides, ["tile"], self._k, self._slots)
        return (
            neighbours_df
            if donor_splits.sum() == 1
            else _merge_neighbour_lists(neighbours_df, self._k)
        )

    def _swept(self, donor_splits: np.ndarray, parallelism: int) -> DataFrame:
        """Cross join checkpointed blocks without a shuffle. A task holds one block per side and its partial results."""
        splits_per_wave = math.ceil(parallelism / STRANDS)
        query_splits = (
            math.ceil(self._n_queries / self._block_rows / splits_per_wave)
            * splits_per_wave
        )
        queries = _checkpoint_blocks(
            self._queries.drop("visits"),
            f"pmod(xxhash64(id), {query_splits})",
            query_splits,
        )
        offsets = donor_splits.cumsum() - donor_splits
        offset_expr, splits_expr = (
            f"{array_literal(values[self._blocks], 'int')}[cell]"
            for values in (offsets, donor_splits)
        )
        donors = _checkpoint_blocks(
            self._donors,
            f"{offset_expr} + pmod(xxhash64(id), {splits_expr})",
            int(donor_splits.sum()),
        )
        donor_blocks = (
            donors.selectExpr("packed as donors")
            .coalesce(STRANDS)
            .hint("shuffle_replicate_nl")
        )
        search = partial(_search_block_pairs, k=self._k, slots=self._slots)
        return _merge_neighbour_lists(
            donor_blocks.crossJoin(queries).mapInArrow(
                search, _neighbour_list_schema(self._donors)
            ),
            self._k,
        )


def exact_neighbours(
    queries: DataFrame,
    donors: DataFrame,
    k: int,
    slots: SlotFunction = missing_cells,
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    return ExactSearch(queries, donors, k, slots, block_cells).neighbours()


def find_bucket_neighbours(
    queries: DataFrame,
    donors: DataFrame,
    k: int,
    slots: SlotFunction = missing_cells,
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """Find the k nearest donors within each query's `bucket`, which may be a single bucket or an array of buckets.

    Consecutive buckets are grouped into regions, and a query is sent once to each of its regions. A region's task
    holds the donors in memory, streams the queries and emits one list across all its buckets. Skewed regions are split.
    """
    spark = queries.sparkSession
    block_rows = _block_rows(donors, block_cells)
    prepare_session(spark)
    n_donors, n_buckets = donors.selectExpr(
        "count(*)", "count(distinct bucket)"
    ).first()
    shift_bits = max(
        (REGION_BLOCKS * block_rows * n_buckets // max(n_donors, 1)).bit_length() - 1, 0
    )

    def explode_regions(df: DataFrame, is_query: bool) -> DataFrame:
        buckets_expr = (
            "bucket"
            if isinstance(df.schema["bucket"].dataType, ArrayType)
            else "array(bucket)"
        )
        regions = expr(
            f"explode_outer(array_distinct(transform(bucket, each -> shiftright(each, {shift_bits}))))"
        )
        return df.withColumns(
            {"bucket": expr(buckets_expr), "asks": lit(is_query)}
        ).withColumn("region", regions)

    sides = explode_regions(queries, True), explode_regions(donors, False)
    by_region = (
        sides[0]
        .select("region", "asks")
        .union(sides[1].select("region", "asks"))
        .groupBy("region")
    )
    region_sizes = checkpoint(
        by_region.agg(
            expr("count_if(asks) as asking"), expr("count_if(not asks) as giving")
        )
    )
    queries_per_core = (
        region_sizes.agg(F.sum("asking")).first()[0] or 0
    ) // get_parallelism(spark)
    queries_per_task = min(
        max(queries_per_core, MIN_PAIRS_PER_TASK // block_rows, 1),
        STREAMED_BLOCKS * block_rows,
    )
    splits_df = region_sizes.selectExpr(
        "region",
        f"asking div {queries_per_task} + 1 as query_blocks",
        f"giving div {REGION_BLOCKS * block_rows} + 1 as donor_blocks",
    )
    n_tasks = min(
        splits_df.selectExpr("sum(query_blocks * donor_blocks)").first()[0] or 1,
        MAX_TASKS,
    )
    splits_df = broadcast(splits_df) if fits_broadcast(region_sizes) else splits_df
    query_tiles, donor_tiles = _replicate_to_tiles(
        *(side.join(splits_df, "region") for side in sides),
        "query_blocks",
        "donor_blocks",
    )
    tiles = query_tiles.unionByName(donor_tiles, allowMissingColumns=True).drop(
        "query_blocks", "donor_blocks"
    )
    tiles = tiles.repartition(2 * n_tasks, "region", "tile").sortWithinPartitions(
        "region", "tile", "asks"
    )
    search = partial(_search_regions, k=k, slots=slots)
    return _merge_neighbour_lists(
        tiles.mapInArrow(search, _neighbour_list_schema(donors)), k
    )


def _block_rows(df: DataFrame, block_cells: int) -> int:
    return max(block_cells // max(get_num_features(df), 1), 1)


def _replicate_to_tiles(
    queries: DataFrame,
    donors: DataFrame,
    query_blocks: int | str,
    donor_blocks: int | str,
) -> list[DataFrame]:
    """Replicate each row once per block of the other side, and return both sides with a `tile` id."""

    def replicate(
        df: DataFrame, own_blocks: int | str, other_blocks: int | str, tile_expr: str
    ) -> DataFrame:
        exploded_df = df.selectExpr(
            "*",
            f"pmod(xxhash64(id), {own_blocks}) own",
            f"explode(sequence(0, {other_blocks} - 1)) other",
        )
        return exploded_df.selectExpr(*df.columns, f"int({tile_expr}) as tile")

    return [
        replicate(queries, query_blocks, donor_blocks, f"own * {donor_blocks} + other"),
        replicate(donors, donor_blocks, query_blocks, f"other * {donor_blocks} + own"),
    ]


def _checkpoint_blocks(df: DataFrame, part: str, count: int) -> DataFrame:
    """Checkpoint one row and partition per `part`, with its rows serialised as an Arrow IPC stream in `packed`."""

    def serialize_block(block: pa.Table) -> pa.Table:
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
            writer.write_table(block.sort_by("id").combine_chunks())
        return pa.table(
            {"part": block["part"][:1], "packed": [sink.getvalue().to_pybytes()]}
        )

    partitioned_df = df.withColumn("part", expr(f"int({part})")).repartitionById(
        count, "part"
    )
    return checkpoint(
        partitioned_df.groupBy("part").applyInArrow(
            serialize_block, "part int, packed binary"
        )
    )


def _deserialize_block(packed: pa.Scalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return _nulls_to_nan(
        pa.ipc.open_stream(packed.as_buffer(), options=options).read_all()
    )


def _nulls_to_nan(table: pa.Table) -> pa.Table:
    """Replace nulls in `features` with NaN, so that later conversions to NumPy are zero-copy."""
    x = np.empty((len(table), len(table["features"][0])))
    start = 0
    for batch in filter(len, table.select(["features"]).to_batches(QUERIES_PER_MATMUL)):
        x[start : start + len(batch)] = to_numpy(batch["features"])
        start += len(batch)
    vectors = pa.ListArray.from_arrays(
        np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], pa.array(x.ravel())
    )
    return table.set_column(table.column_names.index("features"), "features", vectors)


def _neighbour_list_schema(donors: DataFrame) -> str:
    entry_schema = "distance: double, id: bigint, value: double" + (
        ", fold: int" if "fold" in donors.columns else ""
    )
    return f"id bigint, j int, donors array<struct<{entry_schema}>>"


def _search(
    queries: DataFrame, donors: DataFrame, keys: list[str], k: int, slots: SlotFunction
) -> DataFrame:
    ship_package(queries.sparkSession)
    # Re-alias the donor columns to avoid ambiguous references when both sides come from the same DataFrame.
    tiles = queries.groupBy(*keys).cogroup(donors.toDF(*donors.columns).groupBy(*keys))
    return tiles.applyInArrow(
        lambda left, right: _search_tile(left, right, k, slots),
        _neighbour_list_schema(donors),
    )


def _build_donor_block(donors: pa.Table, donor_values: np.ndarray) -> DonorBlock:
    folds = to_numpy(donors["fold"]) if "fold" in donors.column_names else None
    return DonorBlock(to_numpy(donors["features"]), ~np.isnan(donor_values.T), folds)


def _to_struct_lists(mask: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """Build one list of structs per row of the field matrices, keeping the entries selected by `mask`."""
    offsets = np.append(0, mask.sum(axis=1).cumsum()).astype(np.int32)
    entries = pa.StructArray.from_arrays(
        [values[mask] for values in fields.values()], [*fields]
    )
    return pa.ListArray.from_arrays(offsets, entries)


def _iter_query_batches(
    queries: pa.Table, donors: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query indices for each matrix multiplication, with the indices of their candidate donors."""
    split_points = range(QUERIES_PER_MATMUL, len(queries), QUERIES_PER_MATMUL)
    cell_bitmasks = to_numpy(queries["reach"])
    donor_cells = to_numpy(donors["cell"])
    # Batch queries with many candidate cells together; otherwise each would inflate a different batch's candidate set.
    fanout_bin = np.log2(np.bitwise_count(cell_bitmasks).sum(axis=1)) // 2
    for query_idx in np.split(
        np.lexsort((to_numpy(queries["home"]), fanout_bin)), split_points
    ):
        yield query_idx, np.flatnonzero(
            np.unpackbits(np.bitwise_or.reduce(cell_bitmasks[query_idx]))[donor_cells]
        )


def _search_tile(
    queries: pa.Table, donors: pa.Table, k: int, slots: SlotFunction
) -> pa.Table:
    if not len(queries) or not len(donors):
        return pa.table({})
    prepare_worker()
    queries, donors = _nulls_to_nan(queries), _nulls_to_nan(donors.sort_by("id"))
    query_ids = to_numpy(queries["id"])
    donor_ids = to_numpy(donors["id"])
    vectors = to_numpy(queries["features"])
    radii = to_numpy(queries["farthest"])
    slot_mask, donor_values = slots(queries, donors)
    pa.default_memory_pool().release_unused()
    get_full_block = cache(lambda: _build_donor_block(donors, donor_values))
    results = []
    for query_idx, candidates in _iter_query_batches(queries, donors):
        if 2 * len(candidates) > len(donors):
            block = get_full_block()
            candidates = np.arange(len(donors))
        else:
            block = _build_donor_block(
                donors.take(candidates), donor_values[candidates]
            )
        row_idx, slot_idx = np.nonzero(slot_mask[query_idx])
        donor_idx, distances = block.nearest(vectors[query_idx], row_idx, slot_idx, k)
        is_valid = (distances < np.inf) & (distances <= radii[query_idx[row_idx], None])
        entries = {
            "distance": distances,
            "id": donor_ids[candidates[donor_idx]],
            "value": donor_values[candidates[donor_idx], slot_idx[:, None]],
        }
        if block.folds is not None:
            entries["fold"] = block.folds[donor_idx].astype(np.int32)
        neighbours = pa.table(
            {
                "id": query_ids[query_idx[row_idx]],
                "j": slot_idx.astype(np.int32),
                "donors": _to_struct_lists(is_valid, **entries),
            }
        )
        results.append(neighbours.filter(is_valid.any(axis=1)))
    return pa.concat_tables(results)


def _search_block_pairs(
    batches: Iterator[pa.RecordBatch], k: int, slots: SlotFunction
) -> Iterator[pa.RecordBatch]:
    prepare_worker()
    pairs = (
        pair
        for batch in batches
        for pair in zip(batch["part"].to_pylist(), batch["packed"], batch["donors"])
    )
    for _, block_pairs in itertools.groupby(pairs, lambda pair: pair[0]):
        queries, accumulators = None, []
        for _, packed_queries, packed_donors in block_pairs:
            queries = _deserialize_block(packed_queries) if queries is None else queries
            _update_neighbours(
                queries, _deserialize_block(packed_donors), accumulators, k, slots
            )
        query_ids = to_numpy(queries["id"])
        yield from (
            _to_neighbour_batch(query_ids[query_idx], accumulator)
            for query_idx, accumulator in accumulators
        )


def _to_neighbour_batch(
    query_ids: np.ndarray, accumulator: NearestNeighbourAccumulator
) -> pa.RecordBatch:
    is_valid = accumulator.entries["distance"] < np.inf
    columns = [
        query_ids[accumulator.row],
        accumulator.slot.astype(np.int32),
        _to_struct_lists(is_valid, **accumulator.entries),
    ]
    return pa.record_batch(columns, ["id", "j", "donors"]).filter(is_valid.any(axis=1))


def _update_neighbours(
    queries: pa.Table, donors: pa.Table, accumulators: list, k: int, slots: SlotFunction
) -> None:
    """Update each query batch's accumulator in place with a donor block. The first block creates the accumulators."""
    vectors = to_numpy(queries["features"])
    radii = to_numpy(queries["farthest"])
    donor_ids = to_numpy(donors["id"])
    slot_mask, donor_values = slots(queries, donors)
    pa.default_memory_pool().release_unused()
    block = _build_donor_block(donors, donor_values)
    for batch_idx, (query_idx, candidates) in enumerate(
        _iter_query_batches(queries, donors)
    ):
        if batch_idx == len(accumulators):
            accumulators.append(
                (
                    query_idx,
                    NearestNeighbourAccumulator(
                        slot_mask[query_idx],
                        radii[query_idx],
                        k,
                        block.folds is not None,
                    ),
                )
            )
        if len(candidates):
            accumulators[batch_idx][1].meet(
                vectors[query_idx], block, candidates, donor_ids, donor_values
            )


def _split_by_tile_and_side(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, bool, pa.Table]]:
    """Split sorted batches wherever the region, tile or side (query or donor) changes."""
    for batch in (batch for batch in batches if batch.num_rows):
        keys = np.column_stack(
            [to_numpy(batch[name]) for name in ("region", "tile", "asks")]
        )
        for start, end in itertools.pairwise(
            [0, *np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1, len(keys)]
        ):
            yield tuple(keys[start, :2]), bool(keys[start, 2]), pa.Table.from_batches(
                [batch[start:end]]
            )


def _search_regions(
    batches: Iterator[pa.RecordBatch], k: int, slots: SlotFunction
) -> Iterator[pa.RecordBatch]:
    prepare_worker()
    for _, tile_chunks in itertools.groupby(
        _split_by_tile_and_side(batches), lambda chunk: chunk[0]
    ):
        donor_buffer, buckets = [], {}
        for _, is_query, table in tile_chunks:
            if not is_query:
                donor_buffer.append(table)
                continue
            if donor_buffer:
                donors = pa.concat_tables(donor_buffer).sort_by("id")
                donor_buffer = []
                buckets = dict(_iter_bucket_blocks(table, donors, slots))
            if buckets:
                yield _search_buckets(
                    table,
                    slots(table, donors[:1])[0],
                    buckets,
                    k,
                    "fold" in donors.column_names,
                )


def _iter_bucket_blocks(
    queries: pa.Table, donors: pa.Table, slots: SlotFunction
) -> Iterator[tuple[int, tuple]]:
    """Yield each bucket id with its donor block, donor ids and donor values."""
    bucket_ids = to_numpy(donors["bucket"])[:, 0]
    for bucket_id in np.unique(bucket_ids):
        bucket_donors = donors.filter(bucket_ids == bucket_id)
        donor_values = slots(queries[:1], bucket_donors)[1]
        yield bucket_id, (
            _build_donor_block(bucket_donors, donor_values),
            to_numpy(bucket_donors["id"]),
            donor_values,
        )


def _search_buckets(
    queries: pa.Table, slot_mask: np.ndarray, buckets: dict, k: int, has_folds: bool
) -> pa.RecordBatch:
    vectors = to_numpy(queries["features"])
    bucket_lists = queries["bucket"].combine_chunks()
    row_idx = to_numpy(bucket_lists.value_parent_indices())
    bucket_ids = to_numpy(bucket_lists.flatten())
    accumulator = NearestNeighbourAccumulator(
        slot_mask, np.full(len(queries), np.inf), k, has_folds
    )
    for bucket_id, donors in buckets.items():
        query_idx = np.unique(row_idx[bucket_ids == bucket_id])
        for start in range(0, len(query_idx), QUERIES_PER_MATMUL):
            accumulator.search(
                vectors, query_idx[start : start + QUERIES_PER_MATMUL], *donors
            )
    return _to_neighbour_batch(to_numpy(queries["id"]), accumulator)


def _merge_neighbour_lists(neighbours_df: DataFrame, k: int) -> DataFrame:
    """Merge the partial donor lists for each query and slot into a single list of the nearest donors."""
    top_k_expr = f"slice(donors, 1, {k})"
    if "fold" in neighbours_df.schema["donors"].dataType.elementType.names:
        has_capacity = f"size(kept) < {2 * k} and size(filter(kept, other -> other.fold = donor.fold)) < {k}"
        merge_expr = (
            f"(kept, donor) -> if({has_capacity}, array_append(kept, donor), kept)"
        )
        top_k_expr = f"aggregate(donors, slice(donors, 1, 0), {merge_expr})"
    sorted_donors = expr("sort_array(flatten(collect_list(donors))) as donors")
    return (
        neighbours_df.repartition("id")
        .groupBy("id", "j")
        .agg(sorted_donors)
        .withColumn("donors", expr(top_k_expr))
    )
