from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from briefsmith.errors import BriefsmithError
from briefsmith.runtime import filesystem, scratch
from briefsmith.sources import tables
from briefsmith.sources.store import BatchTable
from tests.helpers import make_df, get_physical_plan, collect_sorted_rows

SCHEMA = "key string, value int"


def test_appends_are_idempotent_per_batch_id(spark, tmp_path):
    table = BatchTable(spark, tmp_path / "odd [name] {1}", SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    for batch_id, value in [(0, 1), (1, 2), (1, 99), (None, 3)]:
        table.write(make_df(spark, SCHEMA, [("a", value)]), batch_id)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 2), ("a", 3)]
    assert collect_sorted_rows(table.read(before=1)) == [("a", 1)]


@pytest.mark.parametrize("compact_after", [2, 64])
def test_upsert_replaces_all_rows_with_matching_keys(spark, tmp_path, compact_after):
    table = BatchTable(spark, tmp_path, SCHEMA, ["key"], compact_after)
    expected = []
    for batch_id, keys in enumerate(["aabc", "a", "", "bbd", "ad", "e"]):
        rows = [(key, batch_id) for key in keys]
        previous, expected = expected, sorted(
            [row for row in expected if row[0] not in keys] + rows
        )
        table.write(make_df(spark, SCHEMA, rows))
        assert (
            collect_sorted_rows(table.read()) == expected
            and collect_sorted_rows(table.read(before=batch_id)) == previous
        )
    assert any(tmp_path.glob("snapshot-*")) == (compact_after == 2)


def test_appends_are_compacted_across_batch_id_gaps(spark, tmp_path):
    table = BatchTable(spark, tmp_path, SCHEMA, compact_after=2)
    for batch_id in (0, 1, 4):
        table.write(make_df(spark, SCHEMA, [("a", batch_id)]), batch_id)
    assert (
        collect_sorted_rows(table.read()) == [("a", 0), ("a", 1), ("a", 4)]
        and table.next_batch() == 5
    )
    input_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert input_dirs == {"snapshot-0000000000-0000000003", "batch-0000000004"}


def test_look_up_prunes_buckets_by_key(spark, tmp_path):
    table = BatchTable(
        spark, tmp_path, SCHEMA, ["key"], compact_after=2, bucket_bytes=400
    )
    for value, n_keys in enumerate([300, 200, 100, 50, 20, 10]):
        table.write(
            make_df(spark, SCHEMA, [(str(n), value) for n in range(n_keys)]).coalesce(1)
        )
    matched_df = table.look_up(
        make_df(spark, "key string", [("15",), ("250",), ("absent",)])
    )
    assert collect_sorted_rows(matched_df) == [("15", 4), ("250", 0)]
    assert len(matched_df.inputFiles()) <= 6 and len(table.read().inputFiles()) >= 16
    assert table.read().count() == 300


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = BatchTable(spark, tmp_path, SCHEMA, ["key"])
    df = make_df(spark, SCHEMA, [("a", 1), ("b", 0)])
    table.write(df)
    with pytest.raises(PySparkException):
        table.write(
            df.repartition(2).withColumn("value", (5 / F.col("value")).cast("int"))
        )
    assert (
        collect_sorted_rows(table.read()) == [("a", 1), ("b", 0)]
        and table.next_batch() == 1
    )


@pytest.mark.parametrize("name", ["", ".", "..", "a/b", "../x", None])
def test_safe_join_prevents_path_traversal(name):
    with pytest.raises(ValueError):
        filesystem.safe_join("/data", name)


def make_session_stub(master, conf):
    spark_context = Mock(master=master, getCheckpointDir=Mock(return_value=None))
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = make_session_stub(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.get_checkpoint_folder(cluster_session) == "hdfs:///shared"
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(BriefsmithError):
            scratch.get_checkpoint_folder(make_session_stub(master, {}))
    assert Path(
        scratch.get_checkpoint_folder(make_session_stub("local[2]", {}))
    ).is_dir()


def test_repartitioning_small_table_preserves_filter_pushdown_and_column_pruning(
    spark, sample_dir
):
    df = tables.load(spark, sample_dir, "reviews", spread=True)
    plan = get_physical_plan(df.filter("rating > 4").select("review_id"))
    assert (
        "GreaterThan(rating,4.0)" in plan
        and "struct<review_id:bigint,rating:double>" in plan
    )
