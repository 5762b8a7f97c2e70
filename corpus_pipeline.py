"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate and tokenize.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the corpus tables. Its output is
checkpointed to Parquet and read by the next stage, so losing an executor only recomputes part of a single stage.
Every stage except the last preserves its input columns, and all stages accept an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeledger.llm.columns import whole_text
from wipeledger.llm.decontamination import drop_contaminated
from wipeledger.llm.line_dedup import remove_repeated_lines
from wipeledger.llm.near_dedup import drop_near_duplicates
from wipeledger.llm.piece_model import read_piece_model
from wipeledger.llm.quality import filter_by_quality_score, train_quality
from wipeledger.llm.tables import read_documents, read_table, read_training_labels
from wipeledger.llm.tokenization import round_trip
from wipeledger.session import build_session, new_scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labelled documents in `sf_dir`. Null text is scored as empty."""
    return filter_by_quality_score(
        docs,
        train_quality(
            read_documents(spark, sf_dir),
            read_training_labels(spark, sf_dir, "quality"),
        ),
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping first occurrences. Update `n_chars` and drop documents this leaves blank."""
    deduped_df = remove_repeated_lines(
        docs.select(
            "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
        )
    )
    is_unchanged = F.col("n_removed_lines") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return (
        deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (80% 5-word shingle overlap). Keep all documents with no words."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `token_ids`, token count and lossless round-trip flag. Null text is treated as empty."""
    encoded_df = docs.select(
        "doc_id",
        "lang",
        "source",
        "text",
        round_trip("text", read_piece_model()).alias("tokens"),
    )
    token_columns = {
        "token_ids": F.col("tokens.ids"),
        "n_tokens": F.size("tokens.ids").cast("bigint"),
        "is_lossless": F.col("tokens.decoded") == whole_text("text"),
    }
    return encoded_df.withColumns(token_columns).drop("text", "tokens")


STAGES = [
    ("quality", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents, writing each result under `output_dir` or the shared scratch directory."""
    output_dir = output_dir or new_scratch_path(spark)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    folders = parser.parse_args()
    run(build_session(), folders.data, folders.output)
