"""Graph queries over devices linked by a shared board or battery."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeledger.functions.values import has_imei_format, is_placeholder
from wipeledger.operators.graphs import connected_components, nearest_sources
from wipeledger.operators.joins import join_skewed
from wipeledger.session import materialize
from wipeledger.sources.tables import load

DEVICE_PREFIX = "device:"


def device_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group serials that may identify the same device because they share a board IMEI.

    Returns one row per device serial, with the minimum serial and size of its connected component. Links are
    transitive.
    """
    device_parts = _get_device_parts(
        _read_device_records(spark, data_dir), _board_node_id()
    )
    components = connected_components(
        _build_shared_part_edges(device_parts)
    ).withColumnRenamed("node", "device")
    members = join_skewed(device_parts, components, ["device"], spread_by=["part"])
    group_summary = _group_struct(
        F.min("device"), F.count_distinct("device"), F.count_distinct("part")
    )
    groups = members.groupBy("component").agg(group_summary.alias("linked"))
    linked_devices = join_skewed(
        components, groups, ["component"], spread_by=["device"]
    )

    # Most devices share no parts, so they are excluded from the graph and form singleton groups.
    devices = device_parts.groupBy("device").agg(
        _group_struct(F.col("device"), F.lit(1), F.count("part")).alias("alone")
    )
    device_groups = devices.join(linked_devices, "device", "left").withColumn(
        "group", F.coalesce("linked", "alone")
    )
    return device_groups.select(
        _extract_serial("device").alias("system_serial"), "group.*"
    )


def trace_swapped_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices that may have received parts from an owner-locked device.

    Returns one row per device reachable from a locked device through shared boards or batteries, with the nearest
    locked device and the distance in `hops`.
    """
    records = _read_device_records(spark, data_dir)
    battery_node_id = F.when(
        F.col("battery_serial") != "", F.concat(F.lit("battery:"), "battery_serial")
    )
    locked_devices = (
        records.filter(F.col("find_my_iphone") == "On")
        .select(F.col("device").alias("node"))
        .distinct()
    )
    reachable = nearest_sources(
        _build_shared_part_edges(
            _get_device_parts(records, _board_node_id(), battery_node_id)
        ),
        locked_devices,
    )
    return reachable.filter(F.col("node").startswith(DEVICE_PREFIX)).select(
        _extract_serial("node").alias("system_serial"),
        (F.col("distance") / 2).cast("int").alias("hops"),
        _extract_serial("source").alias("source_serial"),
    )


def _read_device_records(spark: SparkSession, data_dir: str) -> DataFrame:
    records = load(spark, data_dir, "erasure_records").filter(
        F.col("system_serial") != ""
    )
    return records.withColumn("device", F.concat(F.lit(DEVICE_PREFIX), "system_serial"))


def _extract_serial(node: str | Column) -> Column:
    return F.substr(node, F.lit(len(DEVICE_PREFIX) + 1))


def _group_struct(
    min_device: Column, device_count: Column, imei_count: Column
) -> Column:
    group_serial = _extract_serial(min_device).alias("group_serial")
    return F.struct(
        group_serial, device_count.alias("group_size"), imei_count.alias("group_imeis")
    )


def _board_node_id() -> Column:
    imei = F.col("imei")
    return F.when(
        has_imei_format(imei) & ~is_placeholder(imei), F.concat(F.lit("board:"), imei)
    )


def _get_device_parts(records: DataFrame, *parts: Column) -> DataFrame:
    """Return distinct (`device`, `part`) pairs; a null `part` means no part was identified."""
    return materialize(
        records.select("device", F.explode(F.array(*parts)).alias("part")).distinct()
    )


def _build_shared_part_edges(device_parts: DataFrame) -> DataFrame:
    """Build bipartite device-to-part edges for parts seen in more than one device."""
    non_null_pairs = device_parts.dropna()
    shared_parts = (
        non_null_pairs.groupBy("part").count().filter(F.col("count") > 1).select("part")
    )
    return join_skewed(
        non_null_pairs, shared_parts, ["part"], "semi", spread_by=["device"]
    ).toDF("a", "b")
