"""Check that table writes are atomic and never delete previously written files."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.compare import rows
from wipeledger.session import get_checkpoint_dir
from wipeledger.sinks.tables import KeyedTable, Table, read_table
from wipeledger.sinks.versions import VersionedFolder


@pytest.fixture
def pairs(spark):
    return lambda values: spark.sql(
        f"SELECT cast(key AS string), value FROM VALUES {values} AS pairs (key, value)"
    )


def test_failed_write_preserves_existing_rows(spark, output):
    table = Table(spark, output).replace(spark.range(2))
    with pytest.raises(PySparkException, match="lost"):
        table.replace(
            spark.range(100).selectExpr("if(id = 99, raise_error('lost'), id) AS id")
        )
    assert rows(table.read()) == [(0,), (1,)]
    assert rows(table.append(spark.range(2, 3)).read()) == [(0,), (1,), (2,)]


def test_replaced_versions_stay_readable_and_are_listed_for_expiry(spark, output):
    table = Table(spark, output).replace(spark.range(1))
    [old_path], old_df = table.folder.current_paths(), table.read()
    assert rows(table.replace(spark.range(5, 6)).read()) == [(5,)]
    assert rows(old_df) == [(0,)] and table.folder.superseded_paths() == [old_path]


def test_second_concurrent_commit_fails(spark, output):
    folder = VersionedFolder(spark, output)
    write = spark.range(1).write.parquet
    with pytest.raises(FileExistsError):
        folder.publish(lambda path: [write(path), folder.publish(write)])
    assert [Path(path).exists() for path in folder.current_paths()] == [True]


def test_append_batch_is_idempotent(spark, output):
    table = Table(spark, output)
    for batch_id in (0, 1, 1, 2, 2):
        table.append_batch(spark.range(batch_id, batch_id + 1), batch_id)
    assert rows(table.read()) == [(0,), (1,), (2,)]


def test_empty_partitioned_table_preserves_schema(spark, output, pairs):
    table = Table(spark, output, partition_by=["key"]).replace(
        pairs("('007', 1)").limit(0)
    )
    assert table.read().dtypes == [("key", "string"), ("value", "int")]
    assert rows(table.append(pairs("('007', 1), (NULL, 2)")).read()) == [
        (None, 2),
        ("007", 1),
    ]


def test_upsert_replaces_by_key_and_writes_plain_parquet(spark, output, pairs):
    table = (
        KeyedTable(spark, output, ["key"])
        .upsert(pairs("('a', 1), (NULL, 1)"))
        .upsert(pairs("(NULL, 2), ('b', 2)"))
    )
    assert rows(read_table(spark, output)) == [(None, 2), ("a", 1), ("b", 2)]
    table.upsert(pairs("('a', 0)"))
    assert rows(spark.read.parquet(*table.folder.current_paths())) == [
        (None, 2),
        ("a", 0),
        ("b", 2),
    ]


def test_upsert_rewrites_only_changed_shards_and_read_does_not_shuffle(
    spark, output, capsys
):
    base_df = spark.range(200).selectExpr("id", "map('text', 'old') AS content")
    table = KeyedTable(spark, output, ["id"]).replace(base_df)
    old_paths = table.folder.current_paths()
    update_df = spark.sql("SELECT 7L AS id, map('text', 'new') AS content")
    table.upsert(update_df.union(base_df.filter("id > 100")))
    [replaced_path] = set(old_paths) - set(table.folder.current_paths())
    assert len(old_paths) == 4 and table.folder.superseded_paths() == [replaced_path]

    files = sorted(Path(output).rglob("*"))
    assert rows(table.upsert(update_df).read().groupBy("content.text").count()) == [
        ("new", 1),
        ("old", 199),
    ]
    assert sorted(Path(output).rglob("*")) == files
    table.read().explain()
    assert "Exchange" not in capsys.readouterr().out


def test_grouped_upsert_replaces_all_rows_of_matching_keys_only(spark, output, pairs):
    table = KeyedTable(spark, output, ["key"]).upsert(
        pairs("('a', 1), ('a', 2), ('b', 1), ('b', 1), (NULL, 1)")
    )
    table.upsert(pairs("('a', 3), (NULL, 3)")).upsert(pairs("('a', 4), ('a', 5)"))
    assert rows(read_table(spark, output)) == [
        (None, 3),
        ("a", 4),
        ("a", 5),
        ("b", 1),
        ("b", 1),
    ]


def test_cluster_requires_explicit_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
    assert checkpoint_dirs == ["/shared"]


def test_upsert_handles_null_shard_values(spark, output):
    def create_counts_df(*values: tuple):
        return spark.createDataFrame(values, "day int, site string, n int")

    table = KeyedTable(spark, output, ["day", "site"], F.col("day"))
    table.upsert(create_counts_df((None, "a", 1), (None, "b", 1), (7, "a", 1)))
    day_shard_paths = table.folder.current_paths([7])
    table.upsert(create_counts_df((None, "a", 2), (None, "c", 2), (7, "a", 1)))
    stored_rows = sorted(map(tuple, table.read().collect()), key=str)
    assert stored_rows == [(7, "a", 1), (None, "a", 2), (None, "b", 1), (None, "c", 2)]
    assert table.matching(create_counts_df((None, "b", 0))).collect() == [
        (None, "b", 1)
    ]
    assert table.folder.current_paths([7]) == day_shard_paths
