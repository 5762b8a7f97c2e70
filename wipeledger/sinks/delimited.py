"""Delimited text output with a separate header and delimiter for each partition directory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wipeledger.session import create_local_df
from wipeledger.sinks.versions import VersionedFolder

FILE_BYTES = 128 * 2**20


def format_delimited_line(values: Column, delimiter: Column) -> Column:
    """Join values into a line, quoting only those that contain the delimiter, a double quote or a line break."""

    def quote_if_needed(value: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(
            value.contains(delimiter) | value.rlike(r'["\r\n]'), quoted
        ).otherwise(value)

    return F.call_function(
        "array_join", F.transform(values, quote_if_needed), delimiter
    )


def publish_lines(
    lines: DataFrame,
    headers: dict[int, str],
    path: str,
    partition_by: str,
    order_by: str,
) -> None:
    """Write `line` values partitioned by `partition_by` and deduplicated on `order_by`, using one shuffle.

    Each numeric partition gets one file per FILE_BYTES of data, and each file starts with the partition's entry in
    `headers`. Empty partitions get a header-only file.
    """
    partition_bytes = dict(
        lines.groupBy(partition_by).agg(F.sum(F.octet_length("line"))).collect()
    )
    header_rows, layout_rows = [], []
    for partition, header in sorted(headers.items()):
        num_files = partition_bytes.get(partition, 0) // FILE_BYTES + 1
        layout_rows.append((partition, len(header_rows), num_files))
        header_rows += [
            (partition, header, len(header_rows) + file_index)
            for file_index in range(num_files)
        ]
    layout = create_local_df(
        lines.sparkSession,
        layout_rows,
        f"{partition_by} bigint, _first int, _files int",
    )
    file_id = F.col("_first") + F.pmod(F.hash(order_by), F.col("_files"))
    body = lines.join(F.broadcast(layout), partition_by).select(
        partition_by, order_by, "line", file_id.alias("_file")
    )
    sorted_lines = (
        create_local_df(
            lines.sparkSession,
            header_rows,
            f"{partition_by} bigint, line string, _file int",
        )
        .unionByName(body, allowMissingColumns=True)
        .repartitionById(max(len(header_rows), 1), F.col("_file"))
        .dropDuplicates([partition_by, order_by, "_file"])
        .sortWithinPartitions(partition_by, F.col(order_by).asc_nulls_first())
    )
    writer = (
        sorted_lines.select(partition_by, "line")
        .write.partitionBy(partition_by)
        .option("maxRecordsPerFile", 0)
    )
    VersionedFolder(lines.sparkSession, path).publish(writer.text)
