"""Track when each secret was added to a file and whether it is still present. Removed secrets still count as leaked."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    encode,
    expr,
    inline,
    lit,
    sha2,
    size,
    struct,
    substring,
    transform,
)

from crewmap.llm.columns import bind, text_or_empty
from crewmap.llm.secret_ledger import find_secrets
from crewmap.llm.secret_rules import RULES, SecretRule
from crewmap.operators.keyed import aggregate_by_key


def summarize_secret_history(
    history: DataFrame,
    ledger_path: str,
    salt: bytes,
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Scan ``path, commit, text`` rows using a ledger and return one row per path and distinct secret.

    ``commit`` can be any value that sorts chronologically. A secret is identified by its ``kind`` and a
    ``fingerprint`` that is stable across paths. Keep ``salt`` private, or weak passwords could be brute-forced
    from their fingerprints. ``first_commit``, ``last_commit`` and ``n_commits`` summarize the versions that
    contain the secret, and ``is_current`` indicates whether the path's latest version does.

    Null text represents a deleted file, and long texts are scanned in full. Duplicate rows, and rows with the
    same path and commit, count as one version. A null commit sorts first but is only reported if it is the only one.
    Rows with a null path are treated as one file. Other columns are ignored, and empty input produces empty output.
    """
    versions = history.select("path", "commit", "text")

    def compute_fingerprints(utf32_text: Column) -> Column:
        def fingerprint_span(span: Column) -> Column:
            secret = substring(
                utf32_text, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
            )
            fingerprint = sha2(concat(lit(salt), secret), 256)
            return struct(span["kind"].alias("kind"), fingerprint.alias("fingerprint"))

        return transform("secret_spans", fingerprint_span)

    # UTF-32 uses four bytes per code point, so secrets can be sliced by offset without scanning from the start.
    secrets = inline(
        bind(encode(text_or_empty("text"), "UTF-32"), compute_fingerprints)
    )
    findings = find_secrets(versions, ledger_path, rules).where(
        size("secret_spans") > 0
    )
    summary = aggregate_by_key(
        findings.select("path", "commit", secrets).distinct(),
        ["path", "kind", "fingerprint"],
        "min(commit) AS first_commit",
        "max(commit) AS last_commit",
        "count(*) AS n_commits",
    )
    latest_commits = aggregate_by_key(versions, "path", "max(commit)").toDF(
        "file", "newest"
    )
    joined = summary.join(latest_commits, expr("path <=> file"))
    return joined.selectExpr(*summary.columns, "last_commit <=> newest AS is_current")
