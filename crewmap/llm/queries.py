"""Queries that run each operator with its production settings, as functions of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``benchmark``, ``pages`` and ``embeddings``. Results
summarize texts as counts and digests, so two runs can be compared without comparing the full texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    crc32,
    greatest,
    inline,
    length,
    lit,
    max_by,
    posexplode,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
    try_add,
    try_multiply,
    zip_with,
)

from crewmap.llm import chat, secret_rules, token_files
from crewmap.llm.clustering import cluster_vectors
from crewmap.llm.columns import text_or_empty
from crewmap.llm.decontamination import find_contamination
from crewmap.llm.line_dedup import remove_repeated_lines
from crewmap.llm.mixing import plan_mix
from crewmap.llm.near_dedup import find_near_duplicate_groups
from crewmap.llm.personal_data import BASE_PII_TYPES, find_personal_data
from crewmap.llm.quality import BASE_RULES, evaluate_quality
from crewmap.llm.secret_ledger import find_secrets
from crewmap.llm.substring_dedup import remove_repeated_passages
from crewmap.llm.tokenizer import Vocabulary
from crewmap.llm.url_filter import ALLOW, BLOCK, classify_urls
from crewmap.llm.vectors import quantize
from crewmap.llm.whitening import fit_whitening, whiten
from crewmap.session import scratch_folder

VOCABULARY = Vocabulary("word_bpe_49k.json", end_id=1, by_word=True)
MIX = {"weights": (5, 2, 1), "share": 1.5, "max_copies": 2}
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_token_report(docs: DataFrame, output_dir: str) -> DataFrame:
    """Write token files to ``output_dir`` and return each document's offset, token count and checksum."""
    token_files.write_token_files(docs, output_dir, VOCABULARY)
    tokenized_docs = token_files.read_documents(docs.sparkSession, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files to the shared scratch folder and summarize the documents read back from them."""
    return build_token_report(read_table(spark, data_dir), scratch_folder(spark))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any three-line sequences that appear earlier in the corpus."""
    cleaned = remove_repeated_lines(read_table(spark, data_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_removed_lines", "removed_lines", "clean_text"
    )


def build_span_report(
    findings: DataFrame, spans_col: str, base_kinds: Sequence[str]
) -> DataFrame:
    """Return each document's span counts and digest for ``base_kinds``, plus its spans of all kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return findings.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(col(spans_col)).alias("spans"),
        size(spans_col).cast("long").alias("n_spans"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and digest for the four base PII types, plus all its PII spans."""
    findings = find_personal_data(read_table(spark, data_dir))
    return build_span_report(
        findings, "personal_spans", [pii_type.name for pii_type in BASE_PII_TYPES]
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's retained document."""
    return find_near_duplicate_groups(read_table(spark, data_dir))


def build_chat_report(turns: DataFrame) -> DataFrame:
    """Format conversations as training examples, then parse the examples to summarize each conversation."""
    examples = chat.expand_replies(turns, keep_unanswered=True)
    replies = sort_array(
        collect_list(struct("n_turns", chat.extract_target_text().alias("reply")))
    )
    conversations = examples.groupBy("conv_id").agg(
        chat.parse_turns(max_by("text", "n_turns")).alias("turns"),
        array_join(replies["reply"], "").alias("trained"),
        F.sum(length("text")).alias("formatted_chars"),
        count("*").alias("n_examples"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return conversations.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's overlap with the benchmark and the items it matches."""
    return find_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's URL filter verdict and the matching rule."""
    rows = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(inline(rows))
        .toDF("verdict", "host", "path")
    )
    classified = classify_urls(read_table(spark, data_dir, "pages"), rules)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, whether it fails a base rule, and whether it passes all rules."""
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = greatest(*(rule.rejects(col) for rule in BASE_RULES))
    evaluated = evaluate_quality(read_table(spark, data_dir), report=metric_names)
    return evaluated.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words duplicated from earlier documents and a digest of the rest."""
    normalized_text = trim(
        regexp_replace(text_or_empty("clean_text"), r"[\x20\x09-\x0D]+", " ")
    )
    cleaned = remove_repeated_passages(read_table(spark, data_dir))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's source target and the number of words it contributes to the mix."""
    mix_plan = plan_mix(read_table(spark, data_dir), **MIX)
    return mix_plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document, using a new ledger in the shared scratch folder."""
    findings = find_secrets(read_table(spark, data_dir), scratch_folder(spark))
    return build_span_report(
        findings, "secret_spans", [rule.kind for rule in secret_rules.BASE_RULES]
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 16 whitened components of each valid embedding, after quantizing with a large offset.

    ``deviation`` is the exact squared distance from the mean times ``n`` squared, or null on 64-bit overflow.
    """
    quantized = _read_quantized_embeddings(spark, data_dir, scale=64, offset=1_000_000)
    model = fit_whitening(quantized, components=16)
    sums = lit([Decimal(total) for total in model.sums]).cast("array<decimal(38)>")
    centered = zip_with(
        "embedding",
        sums,
        lambda x, total: (x.cast("decimal(19)") * model.count - total).try_cast("long"),
    )
    squares = transform(centered, lambda x: try_multiply(x, x))
    deviation = aggregate(
        squares, lit(0).cast("long"), lambda acc, square: try_add(acc, square)
    )
    whitened = whiten(quantized, model).select(
        "vec_id", deviation.alias("deviation"), "whitened"
    )
    return whitened.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        lit(model.explained.tolist())
        .cast("array<double>")[col("pos")]
        .alias("explained"),
        lit(model.identity_error).alias("identity_error"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid embedding to one of 40 clusters. Inertia is null on 64-bit overflow."""
    result = cluster_vectors(
        _read_quantized_embeddings(spark, data_dir, scale=256),
        width=64,
        clusters=40,
        iterations=5,
        seed=2,
    )
    inertias = result.inertias()
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in result.centroids
    ]

    def lookup_by_cluster(values: Sequence[int | str]) -> Column:
        return lit([str(value) for value in values]).cast("array<string>")[
            col("cluster")
        ]

    return result.assignments.select(
        "*",
        lookup_by_cluster(inertias).try_cast("long").alias("cluster_inertia"),
        lit(str(sum(inertias))).try_cast("long").alias("inertia"),
        lookup_by_cluster(digests).alias("centroid_sha256"),
    )


def _read_quantized_embeddings(
    spark: SparkSession, data_dir: str, scale: int, offset: int = 0
) -> DataFrame:
    embeddings = read_table(spark, data_dir, "embeddings")
    return embeddings.select(
        "vec_id", quantize(col("embedding"), scale, offset).alias("embedding")
    )
