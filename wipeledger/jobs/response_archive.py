"""A lossless archive of landed responses that stores each distinct report text once."""

from itertools import pairwise
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeledger.functions import xml_tree
from wipeledger.functions.text_udf import limit_arrow_batch_size, read_text
from wipeledger.operators.layout import repartition_small_scan
from wipeledger.operators.salting import (
    aggregate_salted_groups,
    join_salted_groups,
    add_salt,
    with_group_totals,
)
from wipeledger.session import materialize, new_scratch_path
from wipeledger.sinks.tables import Table
from wipeledger.sources.reports import REPORT_TAG
from wipeledger.sources.responses import ORIGIN
from wipeledger.sources.tables import load

_REPORT_REF_KEY = ["response_id", "place"]


class ResponseArchive:
    """Stores reports by digest in `texts`, and each response's digests and surrounding text in `responses`.

    Texts are written before the responses that reference them, so every archived response remains restorable if a
    run is interrupted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.texts = Table(spark, f"{path}/texts")
        self.responses = Table(spark, f"{path}/responses")

    def add(self, responses: DataFrame) -> Self:
        """Archive new responses, along with any of their report texts that are not already stored."""
        limit_arrow_batch_size(responses.sparkSession)
        success_body = F.when(F.col("status_code") == 200, F.col("body"))
        body_parts = read_text(
            success_body,
            _split_response_body,
            "struct<between:array<string>,reports:array<string>>",
        )
        new_responses = self.responses.unseen(
            repartition_small_scan(responses), "response_id"
        ).withColumn("cut", body_parts)
        reports = F.coalesce("cut.reports", F.array())
        split_responses = materialize(
            new_responses.select(
                *ORIGIN,
                "status_code",
                F.coalesce("cut.between", F.array("body")).alias("between"),
                F.transform(reports, lambda text: F.unhex(F.sha2(text, 256))).alias(
                    "digests"
                ),
                F.transform(reports, lambda text: F.length(text)).alias("lengths"),
                reports.alias("texts"),
            )
        )
        if not (self.responses.exists() and split_responses.isEmpty()):
            texts = split_responses.select(
                F.inline(F.arrays_zip("digests", "texts"))
            ).toDF("digest", "text")
            self.texts.append(
                self.texts.unseen(texts, "digest").dropDuplicates(["digest"])
            )
            self.responses.append(split_responses.drop("texts"))
        return self

    def restore(self, condition: str = "true") -> DataFrame:
        """Reconstruct the exact original responses whose ids, timestamp and status match the SQL `condition`."""
        selected = self.responses.read().filter(condition)
        report_refs = add_salt(_explode_report_refs(selected), _REPORT_REF_KEY)
        resolved_refs = join_salted_groups(
            report_refs,
            aggregate_salted_groups(report_refs, "digest").join(
                self.texts.read(), "digest"
            ),
            "digest",
        )
        ordered_texts = F.sort_array(F.collect_list(F.struct("place", "text")))["text"]
        with_texts = selected.join(
            resolved_refs.groupBy("response_id").agg(ordered_texts.alias("texts")),
            "response_id",
            "left",
        )
        restored_body = F.array_join(
            F.zip_with(
                "between", "texts", lambda prefix, text: F.concat_ws("", prefix, text)
            ),
            "",
        )
        return with_texts.select(
            *ORIGIN,
            "status_code",
            F.coalesce(restored_body, F.col("between")[0]).alias("body"),
        )

    def savings(self) -> DataFrame:
        """Count total reports, first-seen reports and deduplicated characters for each response that has reports."""
        arrival_order = F.struct("fetched_at", *_REPORT_REF_KEY)
        report_refs = with_group_totals(
            _explode_report_refs(self.responses.read()),
            "digest",
            F.min(arrival_order).alias("first"),
            spread_by=_REPORT_REF_KEY,
        )
        is_new = arrival_order == F.col("first")
        return report_refs.groupBy("response_id").agg(
            F.count("*").cast("int").alias("reports"),
            F.count_if(is_new).cast("int").alias("new_reports"),
            F.sum(F.when(is_new, 0).otherwise(F.col("length"))).alias("saved_chars"),
        )


def _explode_report_refs(responses: DataFrame) -> DataFrame:
    """Return one row per report in each archived response, with its position (`place`), `digest` and `length`."""
    reports = F.posexplode(
        F.arrays_zip(F.col("digests").alias("digest"), F.col("lengths").alias("length"))
    )
    return responses.select("*", reports.alias("place", "report")).select(
        "fetched_at", *_REPORT_REF_KEY, "report.*"
    )


def _split_response_body(body: str) -> tuple[list[str], list[str]]:
    """Split a response body into the text before, between and after its reports, and the report texts."""
    data = body.encode()
    segments = [
        data[start:end].decode()
        for start, end in pairwise(
            [0, *xml_tree.find_child_offsets(data, REPORT_TAG), None]
        )
    ]
    return segments[::2], segments[1::2]


def archive_landed_responses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive landed responses losslessly, deduplicating reports because overlapping fetches repeat most of them.

    Returns one row per archived response, with its total and new report counts, the number of characters saved, and
    the digest of its body as restored from the archive alone.
    """
    archive = ResponseArchive(spark, output or new_scratch_path(spark)).add(
        load(spark, data_dir, "api_responses")
    )
    restored = archive.restore().select(
        "response_id", "control_id", F.sha2("body", 256).alias("body_sha256")
    )
    count_columns = ["reports", "new_reports", "saved_chars"]
    with_counts = restored.join(archive.savings(), "response_id", "left").fillna(
        0, count_columns
    )
    return with_counts.select(
        "response_id", "control_id", *count_columns, "body_sha256"
    )
