"""Reports that run the corpus operators on a directory of tables. Large results are hashed for comparing runs."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeledger.llm import quality, tokenization, toxicity, warc
from wipeledger.llm.batches import make_batch_udf, from_lists
from wipeledger.llm.decontamination import find_contamination
from wipeledger.llm.line_dedup import remove_repeated_lines
from wipeledger.llm.linear_models import TextClassifier
from wipeledger.llm.minhash import MinHash
from wipeledger.llm.near_dedup import find_near_duplicates
from wipeledger.llm.piece_model import read_piece_model
from wipeledger.llm.tables import (
    is_held_out,
    read_documents,
    read_table,
    read_training_labels,
)
from wipeledger.llm.token_counts import count_tokens, lead_and_paragraphs
from wipeledger.operators.salting import with_group_totals
from wipeledger.session import materialize, new_scratch_path


def token_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of the token ids and decoded text.

    Token ids, including BOS and EOS, are hashed as little-endian unsigned 32-bit integers.
    """
    model = read_piece_model(model_path)
    decode = tokenization.make_batch_decoder(model)

    def summarise_tokens(token_lists: pa.Array) -> list[tuple[int, str, str]]:
        ids, offsets = from_lists(token_lists)
        ids_and_texts = zip(
            np.split(ids.astype("<u4"), offsets[1:-1]), decode(token_lists)
        )
        return [
            (
                len(token_ids),
                sha256(token_ids).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
            for token_ids, text in ids_and_texts
        ]

    summarise_udf = make_batch_udf(
        summarise_tokens,
        "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>",
    )
    digests = summarise_udf(tokenization.encode("text", model)).alias("digests")
    return (
        read_documents(spark, data_dir)
        .select("doc_id", digests)
        .select("doc_id", "digests.*")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap. Matched item ids are sorted as strings, comma-joined and hashed."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.get("spans", 0)["start"].alias("first_hit_at"),
    )


def section_token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count the tokens in each document's lead sentence and in each paragraph. The counts sum to `doc_tokens`."""
    token_counts = count_tokens(
        read_documents(spark, data_dir),
        lead_and_paragraphs,
        read_piece_model(model_path),
    )
    sections = token_counts.select(
        "doc_id", "n_tokens", F.posexplode_outer("sections").alias("section", "counts")
    )
    return sections.select(
        "doc_id", "section", "counts.*", F.col("n_tokens").alias("doc_tokens")
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line runs, keeping the first occurrence, and return each document's text and removal counts."""
    deduplicated = remove_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.withColumn(
        "n_removed_runs", F.size("removed_runs").cast("bigint")
    ).drop("removed_runs")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained without the labels of `held_out` documents."""
    docs = read_documents(spark, data_dir)
    return _score_documents(
        docs,
        toxicity.train_toxicity(docs, read_training_labels(spark, data_dir, "toxic")),
        toxicity.TOXICITY_THRESHOLD,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the labels of `held_out` documents."""
    docs = read_documents(spark, data_dir)
    classifier = quality.train_quality(
        docs, read_training_labels(spark, data_dir, "quality")
    )
    return _score_documents(docs, classifier, quality.QUALITY_THRESHOLD)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and `kept` flag, using 80% Jaccard similarity on word bigrams."""
    return find_near_duplicates(
        read_documents(spark, data_dir), MinHash(shingle_words=2)
    ).drop("digest")


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in the new directory `output`, then read them back and list the records.

    A revisit record takes its payload size and digest from the record it refers to, so a broken reference yields
    nulls. `error` is null unless a record is corrupt.
    """
    warc.write_archives(
        read_table(spark, data_dir, "pages"),
        output := output or new_scratch_path(spark),
    )
    headers = F.col("headers")
    payload = F.struct(
        F.octet_length("payload").cast("bigint").alias("bytes"),
        F.sha2("payload", 256).alias("digest"),
    )
    records = warc.read_archives(spark, output).select(
        headers[warc.PAGE_ID.lower()].cast("bigint").alias("page_id"),
        headers["warc-type"].alias("record_type"),
        headers[warc.REFERS_TO_PAGE_ID.lower()].cast("bigint").alias("refers_to"),
        F.coalesce(
            headers["warc-refers-to"], headers["warc-record-id"], F.lit("")
        ).alias("holder"),
        F.when(headers["warc-type"] == "response", payload).alias("payload"),
        "error",
    )
    resolved = with_group_totals(
        materialize(records),
        "holder",
        F.max("payload").alias("full"),
        spread_by=["page_id"],
    )
    payload_cols = F.col("full.bytes").alias("payload_bytes"), F.col(
        "full.digest"
    ).alias("payload_digest")
    return resolved.select(
        "page_id", *payload_cols, "record_type", "refers_to", "error"
    )


def _score_documents(
    docs: DataFrame, classifier: TextClassifier, threshold: float
) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), classifier.score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
