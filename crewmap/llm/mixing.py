"""Mixing sources to target weights by Pareto order sampling (Rosén, 1997)."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    row_number,
    shiftrightunsigned,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from crewmap.llm.columns import (
    bind,
    text_or_empty,
    unused_column_name,
    text_key,
    with_struct_fields,
)
from crewmap.llm.words import WORD_PATTERN
from crewmap.llm.workspace import Materializer, workspace
from crewmap.operators.keyed import lookup_join, aggregate_by_key
from crewmap.session import materialize_as_table

Weights = Mapping[str | None, float] | Sequence[float]
Preference = Callable[[Column], Column]


def prefer_long(size: Column) -> Column:
    """Favour documents that fill more of a training sequence; a 256-word document scores 0.5."""
    return size / (size + 256)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 2,
    preference: Preference = prefer_long,
    seed: int = 0,
) -> DataFrame:
    """Add each document's number of ``copies`` in the mix, plus ``size``, ``source_size`` and ``target``.

    Sizes are word counts. A budget of ``share`` times the total word count is allocated to sources by
    weight. ``weights`` is either a mapping by source name (default 0) or a sequence cycled over the sources
    in code point order. Each target is capped at ``max_copies`` times its source's size, and the excess is
    redistributed to the other sources by weight.

    Every document first gets as many copies as the integer part of its source's sampling rate. The
    fractional part sets its inclusion probability, adjusted by ``preference``: a score from 0 to 1 derived
    from its size or other columns. Documents are ranked by the ratio of random odds to inclusion odds and
    selected in that order until the word budget is reached, so each source is within half a document of its
    target. The random value is a hash of seed, id and text, so reruns and retries are deterministic.

    To avoid sorting an entire source, a histogram of ranks locates the bucket that contains its cutoff.
    The documents are then joined to a table with one row per source.

    A null source is treated as its own source and sorts last. Null or empty text has size 0 and is never
    sampled; long texts are counted in full. Duplicate rows are all counted and tie in rank, and tied rows
    are selected or skipped together. A null id is hashed like any other, and a null preference is treated
    as 0. Empty input produces empty output. Output columns overwrite existing columns with the same names.
    """
    docs_with_plan, sampling_result = _build_sampling_plan(
        docs, weights, share, max_copies, preference, seed
    )
    return with_struct_fields(docs_with_plan, sampling_result).drop(
        unused_column_name(docs)
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 2,
    preference: Preference = prefer_long,
    seed: int = 0,
) -> DataFrame:
    """Return as many copies of each document as ``plan_mix`` assigns, with all columns unchanged."""
    docs_with_plan, sampling_result = _build_sampling_plan(
        docs, weights, share, max_copies, preference, seed
    )
    plan_column = unused_column_name(docs)
    copy_column = unused_column_name(docs_with_plan)
    replicated = docs_with_plan.select(
        "*", explode(array_repeat(lit(0), sampling_result["copies"])).alias(copy_column)
    )
    return replicated.drop(plan_column, copy_column)


def _build_sampling_plan(
    docs: DataFrame,
    weights: Weights,
    share: float,
    max_copies: int,
    preference: Preference,
    seed: int,
) -> tuple[DataFrame, Column]:
    """Return the documents with their source's plan in a temporary column, and an expression to apply it."""
    # Wrapping the source in a struct makes null a regular join key that sorts last.
    stratum = struct(
        isnull("source").alias("unnamed"), text_or_empty("source").alias("name")
    )
    inputs_expr = _sampling_inputs(preference, seed)
    with workspace(docs.sparkSession) as materialize:
        sampling_inputs = materialize(
            docs.select(stratum.alias("stratum"), inputs_expr.alias("ticket"))
        )
        sources = materialize(
            _allocate_source_targets(sampling_inputs, weights, share, max_copies)
        )
        plans = materialize_as_table(
            lookup_join(
                sources,
                _compute_rank_cutoffs(sampling_inputs, sources, materialize),
                "stratum",
            )
        )

    plan_column = unused_column_name(docs)
    source = col(plan_column)

    def apply_plan(doc_inputs: Column) -> Column:
        plan = source["plan"]
        is_sampled = coalesce(
            _sampling_rank(doc_inputs, plan) < source["cutoff"], lit(False)
        )
        copies = when(
            doc_inputs["size"] > 0, plan["certain"] + is_sampled.cast("int")
        ).otherwise(0)
        return struct(
            doc_inputs["size"].alias("size"),
            plan["size"].alias("source_size"),
            plan["target"].alias("target"),
            copies.alias("copies"),
        )

    plan_structs = plans.select(struct("*").alias(plan_column))
    return docs.join(plan_structs, stratum == source["stratum"], "left"), bind(
        inputs_expr, apply_plan
    )


def _sampling_inputs(preference: Preference, seed: int) -> Column:
    """Build a struct of a document's size, preference and uniform random value in the open interval (0, 1)."""
    uniform = (shiftrightunsigned(xxhash64(lit(seed), text_key()), 12) + 0.5) / 2**52

    def build_inputs(size: Column) -> Column:
        clamped_preference = least(
            greatest(preference(size).cast("double"), lit(0.0)), lit(1.0)
        )
        return struct(
            size.alias("size"),
            clamped_preference.alias("preference"),
            uniform.alias("uniform"),
        )

    return bind(
        regexp_count(text_or_empty("text"), lit(WORD_PATTERN)).cast("long"),
        build_inputs,
    )


def _allocate_source_targets(
    sampling_inputs: DataFrame, weights: Weights, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``plan``. The unpartitioned windows process only one row per source."""
    sources = aggregate_by_key(
        sampling_inputs,
        "stratum",
        "sum(ticket.size) AS size",
        # Sum as decimals so the result does not depend on row order.
        "double(sum(CAST(ticket.size * ticket.preference AS DECIMAL(28, 6)))) AS preferred",
    ).withColumns({"weight": _source_weight(weights), "cap": col("size") * max_copies})

    # Water-filling: each row's level is the words per unit of weight if only the preceding sources
    # were capped. The actual level is the maximum across rows.
    sources = sources.selectExpr(
        "*", "coalesce(try_divide(cap, weight), double('inf')) AS full_at"
    )
    level = f"""try_divide(
        {float(share)}D * sum(size) OVER () - (sum(cap) OVER (ORDER BY full_at, stratum) - cap),
        sum(weight) OVER (ORDER BY full_at DESC, stratum DESC))"""
    target = "least(cap, weight * coalesce(max(level) OVER (), 0))"
    targets = sources.selectExpr("*", f"{level} AS level").selectExpr(
        "*", f"{target} AS target"
    )
    return targets.withColumn(
        "rate", expr("coalesce(try_divide(target, size), 0)")
    ).selectExpr(
        "stratum",
        """struct(size, target, int(floor(rate)) AS certain, rate - floor(rate) AS fraction,
                  coalesce(try_divide(preferred, size), 0) AS mean_preference) AS plan""",
    )


def _source_weight(weights: Weights) -> Column:
    values = [
        float(value)
        for value in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and no negative one.")
    if not isinstance(weights, Mapping):
        return get(
            lit(values),
            (row_number().over(Window.orderBy("stratum")) - 1) % len(values),
        )
    named_weights = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    weight_map = map_from_arrays(
        lit(list(named_weights)).cast("array<string>"),
        lit(list(named_weights.values())),
    )
    weight = coalesce(try_element_at(weight_map, "stratum.name"), lit(0.0))
    return when(col("stratum.unnamed"), float(weights.get(None, 0))).otherwise(weight)


def _sampling_rank(doc_inputs: Column, plan: Column) -> Column:
    """Return the Pareto rank q (random odds / inclusion odds), mapped monotonically to [0, 1] as q / (1 + q).

    The preference adjustment keeps inclusion probabilities in range, and their size-weighted mean equals
    the sampling fraction.
    """
    fraction = plan["fraction"]
    uniform = doc_inputs["uniform"]
    inclusion_prob = fraction + least(fraction, 1 - fraction) * (
        doc_inputs["preference"] - plan["mean_preference"]
    )
    return (
        uniform
        * (1 - inclusion_prob)
        / (uniform * (1 - inclusion_prob) + (1 - uniform) * inclusion_prob)
    )


def _compute_rank_cutoffs(
    sampling_inputs: DataFrame, sources: DataFrame, materialize: Materializer
) -> DataFrame:
    """Compute the rank below which each source's documents are sampled.

    Ranks are bucketed, with more buckets for larger sources, so both the buckets and the documents within
    one bucket are cheap to sort. The bucket count is a power of two, so boundaries are exact in floating point.
    """
    ranked = lookup_join(
        sampling_inputs.where("ticket.size > 0"), sources, "stratum", "inner"
    ).select(
        "stratum",
        "ticket.size",
        _sampling_rank(col("ticket"), col("plan")).alias("rank"),
        expr("plan.fraction * plan.size AS wanted"),
        expr("pow(2, ceil(log2(plan.size / 256 + 1) / 2)) AS slices"),
    )
    ranked = ranked.withColumn("slice_end", expr("(floor(rank * slices) + 1) / slices"))

    def compute_running_totals(
        df: DataFrame, order_column: str, *extra_keys: str
    ) -> DataFrame:
        totals = aggregate_by_key(
            df, ["stratum", order_column, *extra_keys], "sum(size) AS size"
        )
        preceding_size_expr = (
            f"sum(size) OVER (PARTITION BY stratum ORDER BY {order_column}) - size"
        )
        return totals.withColumn("before", expr(preceding_size_expr))

    cutoff_buckets = compute_running_totals(ranked, "slice_end", "wanted").where(
        "before <= wanted AND wanted < before + size"
    )
    cutoff_buckets = materialize(
        cutoff_buckets.selectExpr("stratum", "slice_end", "wanted - before AS missing")
    )
    cutoff_bucket_docs = lookup_join(
        ranked, cutoff_buckets, ["stratum", "slice_end"], "inner"
    )
    candidates = compute_running_totals(
        cutoff_bucket_docs, "rank", "slice_end", "missing"
    )
    return aggregate_by_key(
        candidates,
        "stratum",
        "min(IF(before + size / 2 > missing, rank, slice_end)) AS cutoff",
    )
