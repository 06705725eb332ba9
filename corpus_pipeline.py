"""Corpus preprocessing pipeline: filter, clean, deduplicate, decontaminate and tokenize.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
`labels` and `benchmark` tables. Every stage except the last returns only the columns of the
`documents` table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from folioflow.llm import bpe
from folioflow.llm.boilerplate import remove_boilerplate
from folioflow.llm.decontamination import decontaminate
from folioflow.llm.quality import drop_low_quality
from folioflow.llm.simhash import drop_near_duplicates
from folioflow.llm.tables import read_corpus_table
from folioflow.llm.vocabulary import Vocabulary
from folioflow.session import get_session
from folioflow.sources.versions import VersionedFolder, get_current_output_path
from folioflow.sources.workspace import make_scratch_path, materialization_scope

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality rows, such as null or empty text. Identical rows get the same result."""
    return drop_low_quality(
        docs.select(COLUMNS), read_corpus_table(spark, sf_dir, "labels")
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and recompute `n_chars` for modified documents.

    A document is dropped only if it is all boilerplate. Null and empty texts pass through.
    """
    is_unchanged = col("n_dropped") == 0
    return (
        remove_boilerplate(docs.select(COLUMNS))
        .where(is_unchanged | col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )
        .select(COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group. Null and blank texts form a single group."""
    return drop_near_duplicates(docs.select(COLUMNS))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item. Null and empty texts are kept."""
    return decontaminate(
        docs.select(COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token `ids`, token count, and digests of the IDs and the decoded text.

    Null and empty texts produce no tokens.
    """
    vocabulary = Vocabulary.load()
    return bpe.with_digests(bpe.decode(bpe.encode(docs, vocabulary), vocabulary))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    Each output is written as Parquet to a directory named after its stage, then read back as the
    next stage's input. Outputs go under `output_dir` if set, otherwise `spark.checkpoint.dir`.
    Reuse `output_dir` to resume an interrupted run after its last completed stage. An empty input
    table produces an empty result.
    """
    base_dir = output_dir or make_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_output = VersionedFolder(spark, f"{base_dir}/{name}")
        if not stage_output.current():
            with materialization_scope(), stage_output.new_version() as path:
                stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(stage_output.current()[0].path)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line and print the document count after each stage."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", required=True, help="folder for results; reuse it to resume"
    )
    args = parser.parse_args(argv)
    spark = get_session()
    run(spark, args.data, args.output)
    for name, _ in STAGES:
        path = get_current_output_path(spark, args.output, name)
        print(f"{name}: {spark.read.parquet(path).count()} documents in {path}")


if __name__ == "__main__":
    main()
