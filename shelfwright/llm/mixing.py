"""Mix sources to target weights by hash-threshold sampling, using only DataFrame operations.

Each source's target is a number of full passes plus a remainder. The remainder is filled by the
documents whose hash is at or below a threshold. The threshold comes from a histogram of word counts by
hash bucket. Only the boundary bucket is refined, so documents are never sorted. Thresholds for multiple
budgets are computed together and are nested: a larger mix is a superset of every smaller one.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwright.llm.frames import (
    left_join_lookup,
    column,
    text_or_empty,
    with_struct_fields,
)
from shelfwright.operators.joins import lookup_join
from shelfwright.sinks.scratch import Scratch, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
HASH_BITS = 60

# Weights keyed by source name, or a sequence assigned round-robin to sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]

_TARGET_KEY = ("origin", "share")


def plan_mix(
    docs_df: DataFrame,
    weights: Weights,
    shares: Sequence[float] = (1.0,),
    *,
    max_passes: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    bucket_bits: int = 10,
) -> DataFrame:
    """Plan a mix for each budget in `shares`, expressed as a fraction of the total word count.

    Each budget is split across sources by weight. A source is capped at `max_passes` times its size, and the
    excess is redistributed by weight. Sources without a weight contribute nothing. Returns one row per source
    and share with `source_size`, `target`, the number of full `passes` and the hash `threshold`. The sampled
    word count differs from its target by at most half of one document, or of one group of duplicate rows.
    """
    weight_values = weights.values() if isinstance(weights, Mapping) else weights
    if not (
        weights
        and shares
        and all(0 <= value < inf for value in (*weight_values, *shares, max_passes))
    ):
        raise ValueError(
            "weights and shares must be given, and be finite and not negative like max_passes"
        )
    if bucket_bits < 1 or HASH_BITS % bucket_bits:
        raise ValueError(f"bucket_bits must divide {HASH_BITS}")
    sizes_df = docs_df.select(
        _null_safe_source_key(source_col).alias("origin"),
        _sampling_hash(id_col, text_col).alias("draw"),
        _size(text_col).alias("size"),
    )
    with Scratch(docs_df.sparkSession, "mixing") as scratch:
        sizes_df = scratch.save(sizes_df, "sizes")
        sources_df = sizes_df.groupBy("origin").agg(F.sum("size").alias("source_size"))
        targets_df = scratch.save(
            _allocate_targets(sources_df, weights, shares, max_passes), "targets"
        )
        remainder = F.col("target") - F.col("passes") * F.col("source_size")
        searches_df = targets_df.select(
            *_TARGET_KEY,
            F.lit(0).cast("bigint").alias("prefix"),
            remainder.alias("lacking"),
        )
        thresholds_df = _find_hash_thresholds(
            sizes_df.where("size > 0"),
            searches_df.where("lacking > 0"),
            bucket_bits,
            scratch,
        )
        plan_df = targets_df.join(thresholds_df, list(_TARGET_KEY), "left").select(
            "origin.source", "share", "source_size", "target", "passes", "threshold"
        )
        return materialize(plan_df.fillna({"threshold": -1}), "mix-plan")


def assign_mix(
    docs_df: DataFrame,
    plan_df: DataFrame,
    share: float = 1.0,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Add `size`, `source_size`, `target`, `copies` and `taken` (sampled word count) for one share of a plan.

    Null is treated as its own source. Null and blank texts have size 0 and are never sampled, and long
    texts are never split. IDs may be null or duplicated; rows with the same ID, text and source get the
    same number of copies. A source or share missing from the plan gets 0 copies. Other columns pass
    through unless an added column overwrites them, and empty input returns no rows.
    """
    rule = F.struct("source_size", "target", "passes", "threshold")
    rules_df = plan_df.where(F.col("share") == share).select(
        _null_safe_source_key("source").alias("origin"), rule.alias("copies")
    )
    joined_df = left_join_lookup(
        docs_df, rules_df, origin=_null_safe_source_key(source_col), spread_by=id_col
    )
    sizes_df = joined_df.withColumn("size", _size(text_col))
    extra_copy = (_sampling_hash(id_col, text_col) <= F.col("copies.threshold")).cast(
        "bigint"
    )
    copies = F.zeroifnull(
        F.when(F.col("size") > 0, F.col("copies.passes") + extra_copy)
    )
    assignment = F.struct("copies.source_size", "copies.target", copies.alias("copies"))
    assigned_df = with_struct_fields(
        sizes_df, assignment, "source_size", "target", "copies"
    )
    return assigned_df.withColumn("taken", F.col("copies") * F.col("size"))


def mix_sources(
    docs_df: DataFrame,
    weights: Weights,
    share: float = 1.0,
    *,
    max_passes: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return the mixed dataset, with each row emitted unchanged once per copy assigned by `assign_mix`."""
    # Use temporary column names so that `assign_mix` cannot overwrite an input column.
    aliases = {name: f"column_{i}" for i, name in enumerate(docs_df.columns)}
    renamed_df = docs_df.toDF(*aliases.values())
    col_kwargs = {
        "id_col": aliases[id_col],
        "text_col": aliases[text_col],
        "source_col": aliases[source_col],
    }
    plan_df = plan_mix(
        renamed_df, weights, [share], max_passes=max_passes, **col_kwargs
    )
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    replicated_df = assign_mix(renamed_df, plan_df, share, **col_kwargs).withColumn(
        "copy", exploded_copies
    )
    return replicated_df.select(*renamed_df.columns).toDF(*docs_df.columns)


def _null_safe_source_key(source_col: str) -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return F.struct(column(source_col).cast("string").alias("source"))


def _size(text_col: str) -> Column:
    return F.regexp_count(text_or_empty(text_col), F.lit(WORD_PATTERN)).cast("bigint")


def _sampling_hash(id_col: str, text_col: str) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit("mix"), column(id_col), column(text_col)), 64 - HASH_BITS
    )


def _get_source_weight(weights: Weights) -> Column:
    source = F.col("origin.source")
    if isinstance(weights, Mapping):
        by_name = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(by_name)).cast("array<string>"), F.lit(list(by_name.values()))
        )
        return F.coalesce(
            weight_map[source],
            F.when(source.isNull(), float(weights.get(None, 0))),
            F.lit(0.0),
        )
    source_index = (
        F.row_number().over(
            Window.partitionBy("share").orderBy(source.asc_nulls_last())
        )
        - 1
    )
    return F.lit([float(weight) for weight in weights])[source_index % len(weights)]


def _allocate_targets(
    sources_df: DataFrame, weights: Weights, shares: Sequence[float], max_passes: float
) -> DataFrame:
    """Allocate targets by water-filling: equal words per unit weight, up to each cap. Expects one row per source.

    Sources reach their caps in order of cap / weight. Assuming that all sources before a given one are capped
    yields a lower bound on the fill level that is exact at the true cutoff, so the maximum is used.
    """
    weighted_df = sources_df.withColumn(
        "share", F.explode(F.lit(sorted({float(share) for share in shares})))
    )
    weighted_df = weighted_df.withColumns(
        {
            "weight": _get_source_weight(weights),
            "cap": F.col("source_size") * float(max_passes),
        }
    )
    share_window = Window.partitionBy("share")
    prefix_window = share_window.orderBy(
        F.try_divide("cap", "weight").asc_nulls_last(), "origin"
    )
    suffix_window = share_window.orderBy(
        F.try_divide("cap", "weight").desc_nulls_first(), F.desc("origin")
    )
    budget = F.col("share") * F.sum("source_size").over(share_window)
    level = F.try_divide(
        budget - F.sum("cap").over(prefix_window) + F.col("cap"),
        F.sum("weight").over(suffix_window),
    )
    target = F.least(
        "cap", F.zeroifnull(F.col("weight") * F.max("level").over(share_window))
    )
    targets_df = weighted_df.withColumn("level", level).select(
        *_TARGET_KEY, "source_size", target.alias("target")
    )
    return targets_df.withColumn(
        "passes", F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    )


def _find_hash_thresholds(
    sizes_df: DataFrame, searches_df: DataFrame, bucket_bits: int, scratch: Scratch
) -> DataFrame:
    """Refine each search's hash `prefix` to a single threshold, given the words still needed from it (`lacking`)."""
    resolved_dfs = []
    for shift in range(HASH_BITS - bucket_bits, -1, -bucket_bits):
        prefixed_df = sizes_df.withColumn(
            "prefix", F.shiftright("draw", shift + bucket_bits)
        )
        buckets_df = (
            lookup_join(
                prefixed_df,
                searches_df,
                ["origin", "prefix"],
                "inner",
                spread_by="draw",
            )
            .groupBy(
                *_TARGET_KEY, "lacking", F.shiftright("draw", shift).alias("prefix")
            )
            .agg(
                F.sum("size").alias("words"),
                F.min("draw").alias("low"),
                F.max("draw").alias("high"),
            )
        )
        preceding_words = F.sum("words").over(
            Window.partitionBy(*_TARGET_KEY).orderBy("prefix")
        ) - F.col("words")
        boundaries_df = buckets_df.withColumn(
            "lacking", F.col("lacking") - preceding_words
        ).where("0 < lacking AND lacking <= words")
        boundaries_df = scratch.save(boundaries_df, "boundaries")
        include_boundary = 2 * F.col("lacking") >= F.col("words")
        threshold = F.when(include_boundary, F.col("low")).otherwise(F.col("low") - 1)
        resolved_dfs.append(
            boundaries_df.where("low = high").select(
                *_TARGET_KEY, threshold.alias("threshold")
            )
        )
        searches_df = boundaries_df.where("low < high").select(
            *_TARGET_KEY, "prefix", "lacking"
        )
        if searches_df.isEmpty():
            break
    return reduce(DataFrame.unionByName, resolved_dfs)
