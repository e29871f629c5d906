"""ADASYN (He et al. 2008): oversample minority classes, generating more rows where other classes are nearby."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardiomill.functions.arrow import to_numpy
from cardiomill.functions.expressions import uniform
from cardiomill.operators.neighbours import exact_neighbours, drop_excess_duplicates
from cardiomill.operators.splits import class_lookup_sql, get_class_sizes
from cardiomill.runtime import checkpoint

COPIES_PER_CHUNK = 1024


def _build_class_slots(
    queries: pa.Table, donors: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Build slot 0 for neighbours of any class, plus one slot per class. A donor's value is its class label."""
    query_labels = to_numpy(queries["y"])[:, None]
    donor_labels = to_numpy(donors["y"])[:, None]
    classes = np.arange(max(query_labels.max(), donor_labels.max()) + 1)
    slot_mask, donor_mask = (
        np.insert(labels == classes, 0, True, axis=1)
        for labels in (query_labels, donor_labels)
    )
    return slot_mask, np.where(donor_mask, donor_labels, np.nan)


def _find_minority_neighbours(
    df: DataFrame, class_sizes: dict[int, int], k: int
) -> DataFrame:
    """Find each minority row's same-class `peers` and its `hardness`, the other-class count among its k nearest."""
    class_index_expr = class_lookup_sql(
        {y: index for index, y in enumerate(class_sizes)}
    )
    minority_df = df.filter(
        f"{class_lookup_sql(class_sizes)} < {max(class_sizes.values(), default=0)}"
    )
    queries, donors = (
        side.selectExpr("id", "features", f"{class_index_expr} as y")
        for side in (minority_df, df)
    )
    neighbours_df = exact_neighbours(
        queries,
        checkpoint(drop_excess_duplicates(donors, k + 1)),
        k + 1,
        _build_class_slots,
    )
    return (
        neighbours_df.withColumn(
            "others", expr(f"slice(filter(donors, donor -> donor.id != id), 1, {k})")
        )
        .groupBy("id")
        .agg(
            expr("min_by(others.value, j) as classes"),
            expr("max_by(others.id, j) as peers"),
        )
        .join(minority_df.select("id", "y"), "id")
        .selectExpr(
            "id",
            "y",
            "peers",
            f"size(filter(classes, other -> other != {class_index_expr})) as hardness",
        )
    )


def generate_synthetic_rows(df: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Generate rows that roughly balance the classes in `y`, interpolating between same-class neighbours.

    Each row lies a random fraction `step` from its source to a neighbour. `features` must have no missing values.
    """
    class_sizes = get_class_sizes(df)
    sources_df = checkpoint(
        _find_minority_neighbours(df, class_sizes, k).filter("hardness > 0")
    )
    class_hardness_expr = class_lookup_sql(
        dict(sources_df.groupBy("y").sum("hardness").collect())
    )
    deficit_expr = (
        f"({max(class_sizes.values(), default=0)} - {class_lookup_sql(class_sizes)})"
    )
    # One row's quota can be its class's entire deficit, so chunk and repartition quotas before exploding to avoid skew.
    chunks_df = (
        sources_df.withColumn(
            "quota",
            expr(f"bigint(bround({deficit_expr} * hardness / {class_hardness_expr}))"),
        )
        .filter("quota > 0 and size(peers) > 0")
        .withColumn(
            "first", expr(f"explode(sequence(0, quota - 1, {COPIES_PER_CHUNK}))")
        )
        .repartition("id", "first")
    )
    samples_df = chunks_df.withColumn(
        "copy",
        expr(f"explode(sequence(first, least(first + {COPIES_PER_CHUNK}, quota) - 1))"),
    )
    samples_df = samples_df.selectExpr(
        "id as source_id",
        "int(copy) as copy",
        "y",
        f"peers[int({uniform(seed, 'id', 'copy', '0')} * size(peers))] as neighbor_id",
        f"{uniform(seed, 'id', 'copy', '1')} as step",
    )
    return (
        samples_df.join(
            df.selectExpr("id as source_id", "features as source").hint("merge"),
            "source_id",
        )
        .join(
            df.selectExpr("id as neighbor_id", "features as neighbor").hint("merge"),
            "neighbor_id",
        )
        .selectExpr(
            *samples_df.columns,
            "zip_with(source, neighbor, (a, b) -> a + step * (b - a)) as features",
        )
    )
