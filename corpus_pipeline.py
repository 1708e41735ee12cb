"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Run it with ``spark-submit corpus_pipeline.py FOLDER OUTPUT``. The folder holds the Parquet tables
``documents`` and ``benchmark``.

No stage truncates long texts, and every stage returns an empty result for empty input. All stages except
the last preserve their input columns, regardless of column names or null values.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from crewmap.llm.decontamination import drop_contaminated
from crewmap.llm.mixing import mix_sources
from crewmap.llm.near_dedup import drop_near_duplicates
from crewmap.llm.quality import drop_low_quality
from crewmap.llm.queries import MIX, read_table, build_token_report
from crewmap.llm.token_files import require_no_dataset
from crewmap.llm.workspace import workspace
from crewmap.session import materialize_as_table, build_session, scratch_folder

OUTPUT_SETTING = "spark.crewmap.tokens.output"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule.

    Null and empty texts are dropped as too short. Rules apply per row, so duplicates get the same result.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id (nulls last) in each near-duplicate cluster.

    Duplicate rows are collapsed to one. Texts that are null or have no words never match and are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark.

    Null and empty texts are kept, and an empty benchmark drops nothing. Rows are evaluated independently.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of words.

    Null is treated as a separate source. Null and empty texts are dropped. Rows with the same rank are
    sampled the same number of times.
    """
    return mix_sources(docs, **MIX)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return a report of their contents.

    Files go to the output path in the session config, or to the shared scratch folder by default.
    A null or empty text is encoded as just the end token. Duplicates are all written, and null ids sort last.
    """
    return build_token_report(
        docs, spark.conf.get(OUTPUT_SETTING, None) or scratch_folder(spark)
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet.

    Fails before the first stage, rather than in the last, if the output path already holds a dataset.
    """
    if output_path := spark.conf.get(OUTPUT_SETTING, None):
        require_no_dataset(spark, output_path)
    docs = read_table(spark, sf_dir)
    with workspace(spark) as store:
        for _, stage in STAGES:
            docs = store(stage(spark, docs, sf_dir))
        return materialize_as_table(docs)


def main() -> None:
    """Run the pipeline and print the number of documents and tokens written."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("folder", help="holds documents.parquet and benchmark.parquet")
    parser.add_argument("output", help="a new folder for the token files")
    args = parser.parse_args()
    token_report = run(build_session({OUTPUT_SETTING: args.output}), args.folder)
    token_report.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
