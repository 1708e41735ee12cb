"""Small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql.functions import lit

from tests.support import make_df, collect_rows

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"
SYLLABLES = ["ka", "lo", "mi", "ré", "tu", "Sen", "øy", "ba", "𝔁", "ni"]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def generate_words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def join_with_random_whitespace(words, seed=0):
    """Join words, appending random ASCII whitespace to each."""
    rng = random.Random(seed)
    return "".join(
        word + rng.choice([" "] * 12 + ["\n", "  ", "\t", "\r\n", "\v", "\f"])
        for word in words
    )


def edge_case_documents():
    """Return documents covering null, blank and very long text, duplicate rows, and duplicate, null and extreme ids."""
    duplicate_text = join_with_random_whitespace(generate_words("repeated", 90))
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t\n"),
        (9004, "one"),
        (9005, "ONE"),
        (9006, "no\u00a0break\u2028or\x85end \x00 here"),
        (9007, join_with_random_whitespace(generate_words("long", 30_000))),
        (9008, "x" * 50_000),
        (9009, duplicate_text),
        (9009, duplicate_text),
        (9010, join_with_random_whitespace(generate_words("first of two", 80))),
        (9010, join_with_random_whitespace(generate_words("second of two", 80))),
        (None, join_with_random_whitespace(generate_words("nameless", 70))),
        (None, None),
        (-(2**62), join_with_random_whitespace(generate_words("extreme", 60))),
        (
            2**62,
            join_with_random_whitespace(generate_words("extreme", 60))
            + "\n"
            + join_with_random_whitespace(generate_words("second of two", 80))
            + "\n"
            + duplicate_text,
        ),
    ]


def make_documents_df(spark, rows, *conflicting_columns):
    """Build a multi-partition documents DataFrame with extra columns to expose name collisions."""
    return with_extra_columns(
        make_df(spark, DOCUMENTS_SCHEMA, *rows), *conflicting_columns
    ).repartition(3)


def with_extra_columns(df, *conflicting_columns):
    names = ["_spare0", "text_key", "start", "key", "odd. `name`", *conflicting_columns]
    return df.select("*", *(lit("extra").alias(name) for name in names))


def assert_rows(result_df, columns, expected):
    """Assert that the selected columns equal the expected tuples, ignoring row order."""
    actual = [tuple(row.values()) for row in collect_rows(result_df.select(*columns))]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def remove_spans(text, spans):
    """Remove spans from the text. Each span is a dict with ``start`` and ``end`` offsets."""
    for span in reversed(spans):
        text = text[: span["start"]] + text[span["end"] :]
    return text
