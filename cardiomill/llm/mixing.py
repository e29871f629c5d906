"""Mix sources to target weights using pivotal dependent rounding. No Python runs on executors.

Every document in a source has the same, usually fractional, expected number of copies. Rounding these independently
would miss the source's target through sampling variance. The pivotal method (Deville and Tillé 1998) rounds them in
pairs instead, keeping the sampled word count constant until a single document is left to round.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sort_array,
    struct,
    to_json,
    when,
)

from cardiomill.functions.expressions import seeded_hash, uniform
from cardiomill.llm.corpus import deduplicate_by_id, coalesce_to_empty
from cardiomill.llm.joins import join_by_id, salted_join
from cardiomill.operators.ordering import slice_by_range, with_global_ranks
from cardiomill.runtime import checkpoint

WORD = r"[^\x20\x09-\x0D]+"

type Weights = Sequence[float] | Mapping[str | None, float]


def _add_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    ranked = with_global_ranks(
        slice_by_range(sources.withColumn("last", isnull("source")), "last", "source")
    )
    weight = get(
        lit([float(weight) for weight in weights]),
        (col("rank") % len(weights)).cast("int"),
    )
    return ranked.select(*sources.columns, weight.alias("weight"))


def _add_source_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add each source's `target` by water-filling: raise the words per unit weight until the capped set is stable."""
    max_words = col("source_size") * float(max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= max_words
        remaining_words, uncapped_weight = sources.agg(
            F.sum("source_size") * share
            - F.sum(when(is_capped, max_words).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(max_words, col("weight") * words_per_weight)
            )
        words_per_weight = remaining_words / uncapped_weight


def _pivotal_sampling_step(held: Column, rival: Column) -> Column:
    """Transfer mass between two undecided documents until one is rounded up or down. The other is the next `held`.

    A document's mass is its size times its probability of an extra copy. The draw preserves both expected masses.
    """
    total_mass = held["mass"] + rival["mass"]
    max_mass = least(held["size"], total_mass)
    min_mass = greatest(total_mass - rival["size"], lit(0.0))

    def build_state(
        document: Column, residual_mass: Column, selected_ids: Column
    ) -> Column:
        fields = {
            "doc_id": document["doc_id"],
            "size": document["size"],
            "mass": residual_mass,
            "raised": selected_ids,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def transfer_mass(winner: Column, loser: Column) -> Column:
        rounded_up = build_state(
            loser,
            total_mass - winner["size"],
            concat(held["raised"], array(winner["doc_id"])),
        )
        return when(total_mass >= winner["size"], rounded_up).otherwise(
            build_state(winner, total_mass, held["raised"])
        )

    held_wins = rival["luck"] * (max_mass - min_mass) < held["mass"] - min_mass
    return when(held_wins, transfer_mass(held, rival)).otherwise(
        transfer_mass(rival, held)
    )


def _sample_extra_copies(
    undecided: DataFrame, max_stratum_docs: int, fan_in: int, seed: int
) -> DataFrame:
    """Return the ids that get an extra copy, given `doc_id`, `size`, `mass`, `stratum` and the stratum's `documents`.

    Each level of the tree aggregation hashes a source's undecided documents into buckets of about `fan_in`, and each
    bucket passes one residual up. Long documents are paired first, which tends to leave a short one to be rounded to
    the nearest copy at the root.
    """
    initial_state = expr(
        "named_struct('doc_id', bigint(null), 'size', 0L, 'mass', 0D, 'raised', array_repeat(0L, 0))"
    )
    selected_dfs, subtree_size = [], 1
    while subtree_size < max_stratum_docs:
        subtree_size *= fan_in
        bucket = pmod(
            expr(seeded_hash(seed, str(subtree_size), "doc_id")),
            ceil(col("documents") / subtree_size),
        )
        random_draw = expr(uniform(seed, "doc_id", str(-subtree_size))).alias("luck")
        sorted_docs = sort_array(
            collect_list(struct("size", "doc_id", "mass", random_draw)), asc=False
        )
        buckets = undecided.groupBy("stratum", "documents", bucket).agg(
            aggregate(sorted_docs, initial_state, _pivotal_sampling_step).alias("held")
        )
        buckets = checkpoint(buckets).select("stratum", "documents", "held.*")
        selected_dfs.append(buckets.select(explode("raised").alias("doc_id")))
        undecided = buckets.filter("mass > 0").drop("raised")
    return reduce(
        DataFrame.union,
        selected_dfs,
        undecided.filter("2 * mass >= size").select("doc_id"),
    )


def plan_mixture(
    docs: DataFrame,
    weights: Weights = (3, 1, 2),
    share: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 128,
) -> DataFrame:
    """Return one row per document: `doc_id`, `size` in words, `source_size`, source `target`, `taken` words, `copies`.

    A budget of `share` times the total word count is split across sources by weight. `weights` is either a mapping from
    source to weight (default 0) or a sequence cycled over the sources in code point order, nulls last. Each target is
    capped at `max_copies` times the source size, and the excess is redistributed. A source's sampled word count is
    within half a document of its target. Random draws hash `seed` and the ids, so results are deterministic across
    reruns and partitionings.

    A null source is treated like any other. Null, empty and blank texts have size 0, and their copies are rounded down.
    Texts are never truncated for counting. Documents of equal size are paired in id order. Rows are deduplicated by id,
    and rows with a null id are dropped. Empty input gives empty output. Other columns are ignored.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(*weight_values, share) < 0
        or max_copies < 1
        or fan_in < 2
    ):
        raise ValueError(
            "weights and share must not be negative, max_copies is at least 1 and fan_in at least 2"
        )
    size = regexp_count(coalesce_to_empty(), lit(WORD)).cast("long").alias("size")
    stratum = to_json(struct("source")).alias("stratum")
    doc_sizes = checkpoint(
        deduplicate_by_id(docs).select("doc_id", "source", stratum, size)
    )
    sources = doc_sizes.groupBy("stratum", "source").agg(
        expr("sum(size) source_size"), expr("count(*) documents")
    )
    sources = _add_source_targets(
        _add_source_weights(checkpoint(sources), weights), share, max_copies
    )

    doc_rates = salted_join(
        doc_sizes.drop("source"),
        sources.drop("source", "weight"),
        "stratum",
        "documents",
        by="doc_id",
    )
    doc_rates = checkpoint(
        doc_rates.withColumn(
            "rate", expr("coalesce(try_divide(target, source_size), 0D)")
        )
    )
    undecided = doc_rates.withColumn(
        "mass", expr("size * (rate - floor(rate))")
    ).filter("mass > 0")
    extra_copy_ids = _sample_extra_copies(
        undecided, sources.agg(F.max("documents")).first()[0] or 0, fan_in, seed
    )
    copies_expr = "int(floor(rate)) + coalesce(extra, 0)"
    return doc_rates.join(
        extra_copy_ids.withColumn("extra", lit(1)), "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        f"size * ({copies_expr}) as taken",
        f"{copies_expr} as copies",
    )


def apply_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document by its `copies` from `plan_mixture`, preserving all columns including `doc_id`."""
    packed = deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
    with_copies = join_by_id(
        packed, plan.filter("copies != 1").select("doc_id", "copies"), "left"
    )
    return with_copies.select(
        "row", expr("explode(array_repeat(0, coalesce(copies, 1)))")
    ).select("row.*")
