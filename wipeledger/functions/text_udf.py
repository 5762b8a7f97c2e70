"""Arrow UDF wrappers, the single entry point for row-level Python code in a query plan."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Limit the results buffered as Python objects, which are several times larger than their Arrow equivalents.
MAX_BUFFERED_RESULTS = 256
# Parsing a slice takes about ten times its size in memory.
MAX_SLICE_BYTES = 2**20
MAX_BATCH_BYTES = 4 * 2**20
MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to MAX_BATCH_BYTES, unless the session already sets a limit.

    The setting is not restored, because Spark reads it when a plan is executed rather than when it is built.
    """
    if spark.conf.get(MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(MAX_BATCH_BYTES_CONF, MAX_BATCH_BYTES)


def read_text(
    text: Column, parser: Callable[[str], object], return_type: str
) -> Column:
    """Apply `parser` to every non-null string in Arrow batches. `return_type` is the SQL type of the result."""
    arrow_type = sql_to_arrow_type(return_type)

    def parse_all(texts: pa.Array) -> pa.Array:
        return to_arrow(map(parser, texts.to_pylist()), arrow_type).combine_chunks()

    return map_text_slices(text, parse_all, return_type)


def map_text_slices(
    text: Column, parser: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Like `read_text`, but `parser` maps an Arrow array of non-null strings to an array of results.

    Batches are parsed in slices and results are yielded immediately, so a task never buffers a whole batch's results.
    Duplicates within a slice are parsed once. The UDF is marked non-deterministic only to stop the
    optimizer from inlining it into every filter on its result, which would parse each string again.
    """

    def parse_slice(texts: pa.Array) -> pa.Array:
        # An oversized string has its own slice, where dictionary encoding would only copy it and its result.
        if len(texts) == 1 and not texts.null_count:
            return parser(texts)
        encoded = texts.dictionary_encode()
        return parser(encoded.dictionary).take(encoded.indices)

    def parse_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(parse_slice, _iter_slices(batch))

    return F.arrow_udf(
        parse_batches, DataType.fromDDL(return_type)
    ).asNondeterministic()(text)


def sql_to_arrow_type(sql_type: str) -> pa.DataType:
    """Return the Arrow type that Spark expects for results of the given SQL type."""
    return to_arrow_type(DataType.fromDDL(sql_type))


def to_arrow(results: Iterable, arrow_type: pa.DataType) -> pa.ChunkedArray:
    """Convert results to Arrow incrementally, in chunks of MAX_BUFFERED_RESULTS."""
    return pa.chunked_array(
        [
            pa.array(chunk, arrow_type)
            for chunk in batched(results, MAX_BUFFERED_RESULTS)
        ],
        arrow_type,
    )


def to_list_array(rows: Sequence[pa.ChunkedArray], list_type: pa.ListType) -> pa.Array:
    """Build an Arrow list array with one list per element of `rows`."""
    items = pa.chunked_array(
        [chunk for row in rows for chunk in row.chunks], list_type.value_type
    )
    return pa.ListArray.from_arrays(
        list(accumulate(map(len, rows), initial=0)), items.combine_chunks(), list_type
    )


def _iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield contiguous slices of at most MAX_SLICE_BYTES. Strings are never split, so a larger one gets its own slice."""
    start = slice_bytes = 0
    for index, size in enumerate(pc.binary_length(texts).fill_null(0).to_pylist()):
        if index > start and slice_bytes + size > MAX_SLICE_BYTES:
            yield texts[start:index]
            start, slice_bytes = index, 0
        slice_bytes += size
    yield texts[start:]
