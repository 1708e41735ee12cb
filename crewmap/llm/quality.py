"""Filter low-quality documents with a rule cascade that short-circuits on the first rejection."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    avg,
    coalesce,
    concat_ws,
    get,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from crewmap.llm.columns import bind, text_or_empty, with_struct_fields
from crewmap.llm.words import WORD_PATTERN
from crewmap.llm.workspace import workspace

PHRASE_WORDS = 8

_LETTERLESS_WORD = r"(?<!\S)[^\s\p{L}]++(?!\S)"


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicates(values: Column) -> Column:
    return bind(values, lambda array: size(array) - size(array_distinct(array)))


def _count_repeated_phrase_words(words: Column) -> Column:
    """Count the words covered by phrases that occur more than once.

    Most texts have no duplicate phrase hashes and short-circuit to 0. For the rest, phrases are
    sorted so that duplicates are adjacent.
    """

    def map_phrases(func: Callable[[Column, Column], Column]) -> Column:
        starts = sequence(lit(1), size(words) - PHRASE_WORDS + 1)
        return transform(
            starts, lambda start: func(F.slice(words, start, PHRASE_WORDS), start)
        )

    def find_duplicate_starts(phrases: Column) -> Column:
        def is_duplicate(phrase: Column, i: Column) -> Column:
            return phrase["words"].isin(
                get(phrases, i - 1)["words"], get(phrases, i + 1)["words"]
            )

        return sort_array(F.filter(phrases, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: start - get(starts, i - 1))
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(PHRASE_WORDS))
        )

    def to_struct(phrase: Column, start: Column) -> Column:
        return struct(concat_ws(" ", phrase).alias("words"), start.alias("start"))

    return (
        when(size(words) <= PHRASE_WORDS, 0)
        .when(
            _count_duplicates(map_phrases(lambda phrase, _: xxhash64(phrase))) == 0, 0
        )
        .otherwise(
            bind(
                bind(sort_array(map_phrases(to_struct)), find_duplicate_starts),
                count_covered_words,
            )
        )
    )


# Count metrics computed from a text and its words.
METRICS: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: length(concat_ws("", words)),
    "n_symbols": lambda text, words: regexp_count(text, lit("[#*$%&|<>]")),
    "n_lines": lambda text, words: size(_non_blank_lines(text)),
    "n_dup_lines": lambda text, words: _count_duplicates(_non_blank_lines(text)),
    "n_repeat_words": lambda text, words: _count_repeated_phrase_words(words),
    "n_distinct_words": lambda text, words: size(array_distinct(words)),
    "n_capitals": lambda text, words: regexp_count(text, lit(r"\p{Lu}")),
    "n_letterless_words": lambda text, words: regexp_count(text, lit(_LETTERLESS_WORD)),
}


@dataclass(frozen=True)
class Rule:
    """A named rejection predicate. ``rejects`` receives a function that looks up metrics by name."""

    name: str
    rejects: Callable[[Callable[[str], Column]], Column]


BASE_RULES = (
    Rule("too_short", lambda metric: metric("n_words") < 20),
    Rule(
        "repeated_phrases",
        lambda metric: 100 * metric("n_repeat_words") > 30 * metric("n_words"),
    ),
)
RULES = (
    *BASE_RULES,
    Rule("many_symbols", lambda metric: 10 * metric("n_symbols") > metric("n_words")),
    Rule(
        "repeated_lines",
        lambda metric: 100 * metric("n_dup_lines") > 40 * metric("n_lines"),
    ),
    Rule(
        "odd_word_lengths",
        lambda metric: ~metric("word_chars").between(
            3 * metric("n_words"), 12 * metric("n_words")
        ),
    ),
    Rule(
        "tiny_vocabulary",
        lambda metric: metric("n_distinct_words") < 2 * sqrt(metric("n_words")),
    ),
    Rule("shouting", lambda metric: 2 * metric("n_capitals") > metric("word_chars")),
    Rule(
        "few_letters",
        lambda metric: 100 * metric("n_letterless_words") > 40 * metric("n_words"),
    ),
)


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate (``selectivity``) and runtime in seconds (``cost``) on a sample."""

    rule: Rule
    selectivity: float
    cost: float


def estimate_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = 2000
) -> list[RuleEstimate]:
    """Profile each rule independently on the same random sample of at most ``sample_size`` documents."""
    texts = docs.select(text_or_empty("text").alias("text"))
    with workspace(docs.sparkSession) as materialize:
        sample = materialize(
            texts.sample(min(1.0, sample_size / max(texts.count(), 1)), seed=0).limit(
                sample_size
            )
        )

        def profile_rule(rule: Rule) -> tuple[float, float]:
            rejection_rate = sample.agg(
                avg(_quality_expr([rule])["rejected_by"].isNotNull().cast("int"))
            )
            start_time = time.perf_counter()
            return rejection_rate.first()[0] or 0.0, time.perf_counter() - start_time

        # Job startup and tokenization are fixed costs regardless of rule order. The first run is a warm-up.
        overhead = min(
            profile_rule(Rule("idle", lambda metric: metric("n_words") < 0))[1]
            for _ in range(2)
        )
        profiles = [(rule, *profile_rule(rule)) for rule in rules]
    return [
        RuleEstimate(rule, rate, max(seconds - overhead, overhead / 20))
        for rule, rate, seconds in profiles
    ]


def order_rules(estimates: Sequence[RuleEstimate]) -> list[Rule]:
    """Sort rules by descending rejection rate per unit cost. Ties keep their input order."""
    return [
        estimate.rule
        for estimate in sorted(estimates, key=lambda e: -e.selectivity / e.cost)
    ]


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = 2000,
) -> DataFrame:
    """Add the metrics named in ``report``, ``rejected_by`` (the first rule to reject the text) and ``kept``.

    Rules run in the cheapest order according to ``estimate_rules``, and unreported metrics are only
    computed if their rule is reached. Rule order affects ``rejected_by`` but never ``kept``.
    Only the sample is shuffled.

    Each row is evaluated independently and in full, so ids, ties and duplicates have no effect. Null text is
    treated as empty: its metrics are 0 and it is rejected as too short. Empty input produces empty output.
    Output columns overwrite existing columns with the same names.
    """
    ordered_rules = order_rules(estimate_rules(docs, rules, sample_size))
    evaluated = with_struct_fields(docs, _quality_expr(ordered_rules, report))
    return evaluated.drop("kept").withColumn("kept", isnull("rejected_by"))


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = 2000
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, with all columns unchanged."""
    ordered_rules = order_rules(estimate_rules(docs, rules, sample_size))
    return docs.where(_quality_expr(ordered_rules)["rejected_by"].isNull())


def _quality_expr(ordered_rules: Sequence[Rule], report: Sequence[str] = ()) -> Column:
    text = text_or_empty("text")

    def evaluate(words: Column) -> Column:
        def compute_metric(name: str) -> Column:
            return METRICS[name](text, words).cast("long")

        def apply_rules(reported_metrics: Column) -> Column:
            def get_metric(name: str) -> Column:
                return (
                    reported_metrics[report.index(name)]
                    if name in report
                    else compute_metric(name)
                )

            rejections = (
                when(rule.rejects(get_metric), rule.name) for rule in ordered_rules
            )
            first_rejection = coalesce(*rejections, lit(None).cast("string"))
            metrics = (get_metric(name).alias(name) for name in report)
            return struct(*metrics, first_rejection.alias("rejected_by"))

        return bind(F.array(*map(compute_metric, report)), apply_rules)

    return bind(regexp_extract_all(text, lit(WORD_PATTERN), 0), evaluate)
