"""From raw documents to packed training sequences, in five stages.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py SOURCE OUTPUT

Each stage reads the full output of the previous stage and is written to Parquet. All stages except the last return
the documents table schema: extra columns are dropped, and `n_chars` is recomputed whenever the text changes. Null
languages, sources and lengths are passed through, long texts are never truncated, and empty input gives empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from assayer.llm.jaccard_join import drop_near_duplicates
from assayer.llm.jobs import packing_layout, read_corpus_table
from assayer.llm.line_chunks import remove_duplicate_chunks
from assayer.llm.quality import classify, train_classifier
from assayer.llm.substrings import remove_duplicate_passages
from assayer.session import build_session
from assayer.sources.tables import repartition_small_scan, table_path, write_table
from assayer.workspace import output_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _update_lengths_and_drop_blank(
    docs: DataFrame, removed_count_col: str
) -> DataFrame:
    """Recompute `n_chars` for documents that had text removed, and drop those left blank by the removal."""
    is_modified = col(removed_count_col) > 0
    n_chars = when(is_modified, length("text")).otherwise(col("n_chars"))
    return (
        docs.filter(~is_modified | col("text").rlike(r"\S"))
        .withColumn("n_chars", n_chars)
        .select(*COLUMNS)
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in `sf_dir` and keep documents with P(good) >= 0.5.

    Ties are kept, so every document passes when there are no labels. Null and empty texts are scored using only the
    classifier's bias terms. Rows with null or duplicate ids are classified independently.
    """
    model = train_classifier(
        docs, read_corpus_table(spark, sf_dir, "labels"), "quality"
    )
    return (
        classify(repartition_small_scan(docs.select(*COLUMNS)), model)
        .filter(col("probabilities")[1] >= 0.5)
        .select(*COLUMNS)
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line chunks that occur earlier in the corpus, and drop documents left blank.

    Null or empty texts and rows with a null id are unchanged. Duplicate rows produce identical results.
    """
    return _update_lengths_and_drop_blank(
        remove_duplicate_chunks(docs.select(*COLUMNS)), "n_removed_lines"
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (Jaccard similarity >= 0.75 on five-word shingles).

    Null or empty texts and rows with a null id never match and are kept. Rows sharing an id are deduplicated to one.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and drop documents left blank.

    Null or empty texts and rows with a null id are unchanged. Duplicate rows produce identical results.
    """
    return _update_lengths_and_drop_blank(
        remove_duplicate_passages(docs.select(*COLUMNS)), "n_removed"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, regardless of id, into 4,096-token sequences. Null or empty texts yield only the end token."""
    return packing_layout(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("jaccard_join", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, write each to `output/<stage>`, and return the final result."""
    folder = output_folder(spark, output, "corpus_pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a folder for the table of each stage")
    given = parser.parse_args()
    run(build_session(), given.source, given.output).show()
