"""Check that a Python worker buffers only a few megabytes of text at a time, regardless of task input size."""

import pyarrow as pa
import pytest
from pyspark import AccumulatorParam
from pyspark.sql import functions as F
from wipeledger.catalog import QUERIES
from wipeledger.functions.text_udf import read_text

MB = 2**20
MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def largest_batch(spark, setting, monkeypatch):
    """Unset the session's batch limit and return an accumulator of the largest batch sent to Python, in bytes."""

    class MaxAccumulatorParam(AccumulatorParam):
        zero = staticmethod(lambda _: 0)
        addInPlace = staticmethod(max)

    max_batch_bytes = spark.sparkContext.accumulator(0, MaxAccumulatorParam())
    arrow_udf = F.arrow_udf

    def record_size(batch: pa.Array) -> pa.Array:
        max_batch_bytes.add(batch.nbytes)
        return batch

    def create_instrumented_udf(func, return_type):
        def wrapper(udf_input):
            return func(
                record_size(udf_input)
                if isinstance(udf_input, pa.Array)
                else map(record_size, udf_input)
            )

        return arrow_udf(wrapper, return_type, arrow_udf(func, return_type).evalType)

    monkeypatch.setattr(F, "arrow_udf", create_instrumented_udf)
    setting(MAX_BATCH_BYTES_CONF, MB)
    spark.conf.unset(MAX_BATCH_BYTES_CONF)
    return max_batch_bytes


def test_large_batch_results_use_bounded_memory(spark, setting):
    setting(MAX_BATCH_BYTES_CONF, 64 * MB)
    text = F.concat("id", F.repeat(F.lit("x"), 4096))
    result_col = read_text(
        text,
        lambda value: (value, pa.total_allocated_bytes()),
        "struct<text:string,held:bigint>",
    )
    result_df = spark.range(8000, numPartitions=1).select(result_col.alias("read"))
    assert result_df.agg(F.max("read.held") - F.min("read.held")).first()[0] < 4 * MB


def test_results_stay_aligned_with_rows_across_slices(spark):
    texts = [
        None,
        "a" * 2 * MB,
        None,
        "",
        *["é" * (MB // 5), None, "b" * (MB // 3)] * 4,
        "c" * MB,
        None,
    ]
    input_df = spark.createDataFrame(
        list(enumerate(texts)), "id int, text string"
    ).coalesce(1)
    result_df = input_df.select(
        "id",
        read_text(F.col("text"), len, "int"),
        read_text(F.col("text"), str.upper, "string"),
    )
    expected = [
        (i, None, None) if text is None else (i, len(text), text.upper())
        for i, text in enumerate(texts)
    ]
    assert sorted(map(tuple, result_df.collect())) == expected
