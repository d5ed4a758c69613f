"""Tests for warehouse and scratch storage."""

from pathlib import Path
from urllib.parse import urlsplit

import pytest

from martwright.frames import create_literal_df
from martwright.storage.files import Location
from martwright.storage.keyed_table import KeyedTable
from martwright.storage.scratch import (
    release_spilled,
    remove_spilled,
    get_scratch_root,
    spilled,
)
from martwright.storage.warehouse import Warehouse
from tests.support import collect_sorted_rows


def test_writes_are_not_visible_until_published(spark, warehouse):
    warehouse.replace("s.t", spark.range(1))
    staged_table = warehouse.write("s.t", spark.range(3))
    assert warehouse.read("s.t").count() == 1
    warehouse.publish(staged_table)
    assert Warehouse(spark, warehouse.root).read("s.t").count() == 3


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("s.t", spark.range(2))
    failing_df = spark.range(9, numPartitions=3).selectExpr(
        "if(id < 8, id, raise_error('halfway')) as id"
    )
    with pytest.raises(Exception, match="halfway"):
        warehouse.replace("s.t", failing_df)
    assert collect_sorted_rows(warehouse.read("s.t")) == [(0,), (1,)]


def test_table_can_be_replaced_from_itself(spark, warehouse):
    original_df = warehouse.replace("s.t", spark.range(2))
    assert collect_sorted_rows(
        warehouse.replace("s.t", original_df.selectExpr("id + 10 as id"))
    ) == [(10,), (11,)]
    (unused_dir,) = warehouse.unused_folders()
    assert (
        collect_sorted_rows(spark.read.parquet(unused_dir))
        == collect_sorted_rows(original_df)
        == [(0,), (1,)]
    )


def test_create_if_absent_preserves_existing_empty_table(spark, warehouse):
    warehouse.create_if_absent("s.t", spark.range(0))
    assert warehouse.create_if_absent("s.t", spark.range(5)).count() == 0


def test_append_to_partitioned_table_preserves_schema(spark, warehouse):
    df = create_literal_df(spark, [("01", 1), (None, 2)], "part string, `a b` int")
    warehouse.replace("s.t", df, ["part"])
    warehouse.publish(warehouse.write("s.t", df, ["part"]).after(warehouse.find("s.t")))
    assert collect_sorted_rows(warehouse.read("s.t")) == [
        (None, 2),
        (None, 2),
        ("01", 1),
        ("01", 1),
    ]


def test_appends_are_compacted_periodically(spark, warehouse, monkeypatch):
    monkeypatch.setattr("martwright.storage.warehouse._APPENDS_PER_REWRITE", 3)
    for batch_id in range(7):
        warehouse.publish(
            warehouse.appended(
                warehouse.write("s.t", spark.range(batch_id, batch_id + 1))
            )
        )
        assert collect_sorted_rows(warehouse.read("s.t")) == [
            (i,) for i in range(batch_id + 1)
        ]
    assert len(warehouse.find("s.t").versions) == 3


def test_small_upserts_are_buffered_until_merge_threshold(spark, warehouse):
    def create_batch(keys: range, value: int):
        return spark.range(keys.start, keys.stop).selectExpr("id", f"{value}L as value")

    table = KeyedTable(
        warehouse, "s.t", "id bigint, value bigint", _get_max_value_per_id
    )
    table.upsert(create_batch(range(20_000), 1))
    base_snapshot = warehouse.find("s.t")
    for changes_df in (
        create_batch(range(19_999, 20_001), 2),
        create_batch(range(10_000), 0),
    ):
        table.upsert(changes_df)
        assert warehouse.find("s.t") == base_snapshot
        assert collect_sorted_rows(table.read().groupBy("value").count()) == [
            (1, 19_999),
            (2, 2),
        ]
    table.upsert(create_batch(range(1), 2))
    assert collect_sorted_rows(warehouse.read("s.t").groupBy("value").count()) == [
        (1, 19_998),
        (2, 3),
    ]
    assert warehouse.read("s.t_changes").isEmpty()


def _get_max_value_per_id(rows):
    return rows.groupBy("id").max("value").toDF("id", "value")


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(LookupError, match="s.absent"):
        warehouse.read("s.absent")


def test_tables_can_be_queried_in_sql(spark, warehouse):
    warehouse.replace("shop.sales", spark.range(3))
    warehouse.register_views("shop")
    assert spark.sql("select sum(id) from shop.sales").first()[0] == 3


def test_metadata_file_cannot_be_overwritten(spark, tmp_path):
    metadata_file = Location(spark, tmp_path / "note.json")
    metadata_file.create_json("é")
    with pytest.raises(FileExistsError):
        metadata_file.create_json("other")
    assert metadata_file.read_json() == "é"


def test_scratch_uses_checkpoint_dir_and_cleanup_removes_only_spills(spark):
    table_df = Warehouse(spark).replace("s.t", spark.range(2))
    spill_file = Path(urlsplit(spilled(spark.range(2)).inputFiles()[0]).path)
    assert spark.conf.get("spark.checkpoint.dir", "") in get_scratch_root(spark)
    assert spill_file.is_relative_to(urlsplit(get_scratch_root(spark)).path)
    remove_spilled(spark)
    assert not spill_file.exists()
    assert table_df.count() == 2


def test_release_removes_only_spills_read_by_dataframe(spark, warehouse):
    used_df = spilled(spark.range(1))
    other_df = spilled(spark.range(2))
    table_df = warehouse.replace("s.t", spark.range(3))
    release_spilled(used_df.union(table_df))
    assert not Path(urlsplit(used_df.inputFiles()[0]).path).parent.exists()
    assert (other_df.count(), table_df.count()) == (2, 3)
