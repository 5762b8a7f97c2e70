"""Check the physical plan properties that matter at scale."""

import re

import pytest
from pyspark.sql import functions as F
from wipeledger.catalog import QUERIES
from wipeledger.operators.salting import (
    aggregate_salted_groups,
    held_in_place,
    join_salted_groups,
    add_salt,
)
from wipeledger.session import materialize
from wipeledger.sinks.tables import KeyedTable


@pytest.fixture
def plan_of(spark, samples, setting, capsys):
    """Return a function that gets a query's plan, using small input splits to simulate a large dataset."""
    setting("spark.sql.files.maxPartitionBytes", 8192)

    def explain(query_name: str) -> str:
        QUERIES[query_name](spark, f"{samples}/sf0.01").explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def checkpoints(spark, monkeypatch) -> list[list[str]]:
    """Record the columns of each DataFrame checkpointed during the test."""
    df_class = type(spark.range(0))
    checkpointed_columns = []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_columns.append(df.columns) or original_checkpoint(df),
    )
    return checkpointed_columns


@pytest.fixture
def shuffles_per_write(spark, monkeypatch) -> list[list[str]]:
    """Record the shuffle schemas of each DataFrame written during the test."""
    df_class = type(spark.range(0))
    schemas_per_write = []
    get_writer = df_class.write.fget

    def record_write(df):
        schemas_per_write.append(
            get_shuffle_schemas(df._jdf.queryExecution().executedPlan())
        )
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(record_write))
    return schemas_per_write


def get_shuffle_schemas(node) -> list[str]:
    """Return the schema of each shuffle in a physical plan, including aggregation buffers that the plan text hides."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return get_shuffle_schemas(node.initialPlan())
    children = node.children()
    child_schemas = [
        schema
        for i in range(children.size())
        for schema in get_shuffle_schemas(children.apply(i))
    ]
    return (
        [*child_schemas, node.schema().catalogString()]
        if node.nodeName() == "Exchange"
        else child_schemas
    )


def get_shuffle_columns(plan: str) -> list[str]:
    return re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("match_erasure_disks", 1), ("unerased_disks", 1), ("truncate_user_fields", 1)],
)
def test_documents_are_parsed_once_and_raw_text_is_not_shuffled(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert len(re.findall(r"\(\d+\) ArrowEvalPython", plan)) == 1
    assert len(get_shuffle_columns(plan)) == shuffles
    assert not re.search("report_xml|body", "".join(get_shuffle_columns(plan)))


def test_building_records_needs_no_join(plan_of):
    plan = plan_of("build_erasure_records")
    assert "Join" not in plan and len(get_shuffle_columns(plan)) == 1


def test_deduplication_shuffles_only_required_columns(plan_of):
    plan = plan_of("device_latest_status")
    assert "Python" not in plan and not re.search(
        "comments|other_fields", "".join(get_shuffle_columns(plan))
    )


def test_audit_prunes_columns_and_does_not_shuffle(plan_of):
    plan = plan_of("audit_erasure_timing")
    assert (
        "ReadSchema: struct<record_id:bigint,start_time:string,end_time:string,elapsed_time:string>"
        in plan
    )
    assert get_shuffle_columns(plan) == []


def test_filters_are_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*IsNotNull\(battery_serial\)",
        plan_of("battery_health_by_model"),
    )


def test_salted_join_to_cached_rows_shuffles_only_aggregates(spark, setting, capsys):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    salted_df = materialize(
        add_salt(spark.range(100).selectExpr("id", "struct(id % 3) AS key"), ["id"])
    )
    aggregated_df = materialize(
        aggregate_salted_groups(salted_df, "key", F.count("*").alias("size"))
    )
    with held_in_place(salted_df, "key") as cached_df:
        joined_df = join_salted_groups(cached_df, aggregated_df, "key")
        joined_df.explain()
        assert (
            capsys.readouterr().out.count("ENSURE_REQUIREMENTS") == 1
            and joined_df.count() == 100
        )
    assert not cached_df.is_cached


@pytest.mark.parametrize(
    ("name", "payload"),
    [("export_request_csv", "line"), ("land_reports_by_site_day", "report_xml")],
)
def test_wide_payload_is_checkpointed_once_and_shuffled_once_on_write(
    spark, samples, checkpoints, shuffles_per_write, name, payload
):
    QUERIES[name](spark, f"{samples}/sf0.001")
    assert sum(payload in columns for columns in checkpoints) == 1
    contains_payload = re.compile(rf"\b{payload}:").search
    assert (
        max(
            len(list(filter(contains_payload, shuffles)))
            for shuffles in shuffles_per_write
        )
        == 1
    )


def test_upsert_checkpoints_only_its_input_once(spark, output, checkpoints):
    table = (
        KeyedTable(spark, output, ["id"])
        .replace(spark.range(5))
        .upsert(spark.range(3, 8))
    )
    assert checkpoints == [["id"]] and table.read().count() == 8
