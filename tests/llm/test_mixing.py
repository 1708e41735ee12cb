import random
from collections import defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import lit, xxhash64

from crewmap.llm.columns import text_key
from crewmap.llm.mixing import mix_sources, plan_mix, prefer_long
from tests.llm.corpus import (
    assert_rows,
    edge_case_documents,
    with_extra_columns,
    split_words,
)
from tests.support import make_df, collect_rows

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def reference_target_sizes(sizes, weights, share, max_copies):
    targets, remaining_budget = {}, share * sum(sizes.values())
    while uncapped := [source for source in sizes if source not in targets]:
        total_weight = sum(weights[source] for source in uncapped) or 1
        allocations = {
            source: remaining_budget * weights[source] / total_weight
            for source in uncapped
        }
        capped = {
            source: cap
            for source in uncapped
            if allocations[source] > (cap := max_copies * sizes[source])
        }
        targets |= capped or allocations
        remaining_budget -= sum(capped.values())
    return targets


def assert_matches_target_sizes(plan_rows, weights, share, max_copies):
    by_source = defaultdict(list)
    for row in plan_rows:
        assert row["size"] == len(split_words(row["text"]))
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    if not isinstance(weights, dict):
        weights = dict(
            zip(
                sorted(sizes, key=lambda source: (source is None, source)),
                cycle(weights),
            )
        )
    for source, target in reference_target_sizes(
        sizes, defaultdict(int, weights), share, max_copies
    ).items():
        rows = by_source[source]
        (reported_sizes,) = {(row["source_size"], row["target"]) for row in rows}
        assert reported_sizes == (sizes[source], pytest.approx(target))
        sampled_size = sum(row["size"] * row["copies"] for row in rows)
        assert abs(sampled_size - target) <= max(row["size"] for row in rows) / 2 + 1e-6
        assert all(
            abs(row["copies"] - target / sizes[source]) < 1
            for row in rows
            if row["size"]
        )
        assert all(row["copies"] == 0 for row in rows if not row["size"])


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(10)
    sources = ["hot"] * 12 + ["B", "a", "a", "é", "𝔁", "\uffff", "", None]
    rows = [
        (doc_id, "w " * rng.randint(1, 300), rng.choice(sources))
        for doc_id in range(1500)
    ]
    rows += [*((*row, "odd") for row in edge_case_documents()), (-1, None, "wordless")]
    return with_extra_columns(
        make_df(spark, DOCUMENTS_SCHEMA, *rows), "size", "Copies", "stratum"
    )


@pytest.mark.parametrize(
    ("weights", "share", "max_copies"),
    [((5, 2, 1), 1.5, 2), ({"hot": 1, "a": 0.5, None: 3, "gone": 9}, 0.7, 4)],
)
def test_source_sizes_are_within_half_a_document_of_target(
    docs, weights, share, max_copies
):
    plan_rows = collect_rows(plan_mix(docs, weights, share, max_copies))
    assert len(plan_rows) == docs.count()
    assert_matches_target_sizes(plan_rows, weights, share, max_copies)

    mixed_df = mix_sources(docs.repartition(5), weights, share, max_copies)
    assert mixed_df.columns == docs.columns
    assert_rows(
        mixed_df,
        ["doc_id"],
        [(row["doc_id"],) for row in plan_rows for _ in range(row["copies"])],
    )


def test_sampling_matches_length_weighted_inclusion_probabilities(spark):
    sizes = (20, 600)
    rows = [(doc_id, "w " * sizes[doc_id % 2], "only") for doc_id in range(4000)]
    plan_rows = collect_rows(
        plan_mix(make_df(spark, DOCUMENTS_SCHEMA, *rows), [1], share=1.5).select(
            "size", "copies"
        )
    )
    mean_preference = sum(size * prefer_long(size) for size in sizes) / sum(sizes)
    for size in sizes:
        copies = [row["copies"] for row in plan_rows if row["size"] == size]
        assert sum(copies) / len(copies) == pytest.approx(
            1.5 + (prefer_long(size) - mean_preference) / 2, abs=0.03
        )


def test_empty_input_returns_no_rows(spark):
    assert not plan_mix(make_df(spark, DOCUMENTS_SCHEMA), [1]).collect()


def test_sample_matches_reference_pareto_sampling_per_source(docs):
    plan_df = plan_mix(docs, (5, 2, 1), share=1.2).withColumn(
        "lot", xxhash64(lit(0), text_key())
    )
    by_source = defaultdict(list)
    for row in collect_rows(plan_df.where("size > 0")):
        by_source[row["source"]].append(row)
    for rows in by_source.values():
        total_size = sum(row["size"] for row in rows)
        base_copies, fraction = divmod(rows[0]["target"] / total_size, 1)
        mean_preference = (
            sum(row["size"] ** 2 / (row["size"] + 256) for row in rows) / total_size
        )
        by_rank, remaining_budget = defaultdict(list), fraction * total_size
        for row in rows:
            uniform = ((row["lot"] % 2**64 >> 12) + 0.5) / 2**52
            probability = fraction + min(fraction, 1 - fraction) * (
                row["size"] / (row["size"] + 256) - mean_preference
            )
            by_rank[
                probability
                and uniform / (1 - uniform) / (probability / (1 - probability))
            ].append(row)
        for rank in sorted(by_rank):
            size = sum(row["size"] for row in by_rank[rank])
            assert {row["copies"] for row in by_rank[rank]} == {
                base_copies + (size / 2 <= remaining_budget)
            }
            remaining_budget -= size
