"""Exact similarity join for strings within an edit distance of two, without a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crewmap.session import materialize, ensure_parallelism

MAX_EDIT_DISTANCE = 2

# Length limit for matching by deletion signatures, whose number grows quadratically with length.
_MAX_DELETION_TEXT_LENGTH = 64


def edit_distance_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return ``left_text, right_text, distance`` for distinct ``text`` pairs within the maximum distance.

    Candidate pairs are found by joining on signatures that any matching pair must share, then verified
    by Levenshtein distance. Texts are deduplicated before their signatures are generated.
    """
    left, right = (_distinct_texts(df) for df in (left, right))
    max_length = _MAX_DELETION_TEXT_LENGTH
    left_signatures = _deletion_signatures(
        left.where(f"length(text) <= {max_length}")
    ).union(_segment_signatures(left.where(f"length(text) > {max_length}"), slack=0))
    right_signatures = _deletion_signatures(
        right.where(f"length(text) <= {max_length + MAX_EDIT_DISTANCE}")
    ).union(
        _segment_signatures(
            right.where(f"length(text) > {max_length - MAX_EDIT_DISTANCE}"),
            slack=MAX_EDIT_DISTANCE,
        )
    )
    # Force a sort-merge join: the optimizer underestimates the exploded signatures and might broadcast them.
    candidates = (
        left_signatures.toDF("left_hash", "signature")
        .hint("merge")
        .join(right_signatures.toDF("right_hash", "signature"), "signature")
    )
    return (
        candidates.select("left_hash", "right_hash")
        .distinct()
        .join(left.toDF("left_text", "left_hash"), "left_hash")
        .join(right.toDF("right_text", "right_hash"), "right_hash")
        .selectExpr(
            "left_text",
            "right_text",
            f"levenshtein(left_text, right_text, {MAX_EDIT_DISTANCE}) AS distance",
        )
        .where("distance >= 0")
    )


def _distinct_texts(df: DataFrame) -> DataFrame:
    """Deduplicate the texts and add the hash that replaces them in the large signature shuffle."""
    texts = (
        df.select("text").distinct().selectExpr("text", "xxhash64(text) AS text_hash")
    )
    return ensure_parallelism(materialize(texts), "text_hash")


def _deletion_signatures(texts: DataFrame) -> DataFrame:
    """Generate a signature for every variant of a text with up to two characters deleted.

    Texts that share a signature are at most four edits apart, so even names built from a few common
    parts do not skew the join. Deleting at a position past the end is a no-op.
    """
    return (
        texts.selectExpr("*", "explode(sequence(1, length(text) + 1)) AS first")
        .selectExpr("*", "overlay(text, '', first, 1) AS shorter")
        .selectExpr(
            "*", "explode(sequence(first, greatest(first, length(text)))) AS second"
        )
        .selectExpr(
            "text_hash", "xxhash64(overlay(shorter, '', second, 1)) AS signature"
        )
    )


def _segment_signatures(texts: DataFrame, slack: int) -> DataFrame:
    """Generate a signature for each third of a long text; two edits leave at least one third unchanged.

    ``slack`` adds signatures for every length difference and segment offset of up to that many characters.
    """
    return (
        texts.selectExpr("*", "explode(array(0, 1, 2)) AS third")
        .selectExpr(
            "*",
            f"explode(sequence(length(text) - {slack}, length(text) + {slack})) AS size",
        )
        .selectExpr("*", f"explode(sequence(-{slack}, {slack})) AS moved")
        .selectExpr("*", "size DIV 3 AS width")
        .selectExpr(
            "text_hash",
            "xxhash64(size, third, substring(text, 1 + third * width + moved, width)) AS signature",
        )
    )
