import datetime
from itertools import count

import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows, collect_rows
from tests.made_up import make_df
from tripweave.sources import filesystem
from tripweave.sources.tables import (
    BatchTable,
    KeyedTable,
    PartitionedTable,
    write_split,
    write_table,
)

ROW_SCHEMA = "key string, value int"
DATED_ROW_SCHEMA = "day date, value int"
MONDAY, TUESDAY, WEDNESDAY = (datetime.date(2024, 10, day) for day in (14, 15, 16))


def test_append_is_idempotent_per_label(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), ROW_SCHEMA)
    assert collect_rows(table.read()) == []
    for label, value in [("first", 1), ("second", 2), ("first", 3)]:
        table.append(make_df(spark, ROW_SCHEMA, [(label, value)]), label)
    assert_same_rows(table.read(), [("first", 1), ("second", 2)])
    assert collect_rows(table.read(table.batches_before("second"))) == [("first", 1)]


def test_failed_write_is_invisible_to_table_and_parquet_readers(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), ROW_SCHEMA)
    table.append(make_df(spark, ROW_SCHEMA, [("a", 1)]))
    with pytest.raises(KeyError), table.new_batch("broken") as batch_dir:
        make_df(spark, ROW_SCHEMA, [("b", 2)]).write.parquet(batch_dir)
        raise KeyError
    assert not table.has("broken")
    assert (
        collect_rows(table.read())
        == collect_rows(spark.read.parquet(str(tmp_path)).drop("batch"))
        == [("a", 1)]
    )


def test_upsert_keeps_latest_row_per_key_including_null_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ROW_SCHEMA, ["key"])
    table.upsert(make_df(spark, ROW_SCHEMA, [("a", 1), ("b", 1), (None, 1)]), "one")
    table.upsert(make_df(spark, ROW_SCHEMA, [("a", 2), (None, 2)]), "two")
    table.upsert(make_df(spark, ROW_SCHEMA, [("a", 3), ("c", 3)]), "three")
    table.upsert(make_df(spark, ROW_SCHEMA, [("a", 2), (None, 2)]), "two")
    assert_same_rows(table.read(), [("a", 3), ("b", 1), ("c", 3), (None, 2)])


def test_compacts_small_upserts_without_rewriting_large_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ROW_SCHEMA, ["key"], max_batches=3)
    table.upsert(
        spark.range(20_000).selectExpr("string(id) AS key", "0 AS value"), "large"
    )
    for value in range(1, 5):
        table.upsert(
            make_df(spark, ROW_SCHEMA, [("7", value), (str(value), value)]),
            f"small{value}",
        )
    live_batches = table.log.live_batches()
    assert len(live_batches) <= 3
    assert live_batches[0].label == "large"
    assert table.read().count() == 20_000
    assert_same_rows(
        table.read().where("value > 0"),
        [("7", 4), ("1", 1), ("2", 2), ("3", 3), ("4", 4)],
    )


def test_replace_overwrites_only_selected_partitions(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), DATED_ROW_SCHEMA, "day")
    table.replace(
        make_df(
            spark,
            DATED_ROW_SCHEMA,
            [(MONDAY, 1), (TUESDAY, 1), (WEDNESDAY, 1), (None, 1)],
        )
    )
    table.replace(
        make_df(spark, DATED_ROW_SCHEMA, [(MONDAY, 2), (TUESDAY, 2)]),
        [TUESDAY, WEDNESDAY],
    )
    assert_same_rows(table.read(), [(MONDAY, 1), (TUESDAY, 2), (None, 1)])
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select("day", "value"),
        collect_rows(table.read()),
    )
    table.replace(make_df(spark, DATED_ROW_SCHEMA, [(WEDNESDAY, 3)]))
    assert_same_rows(table.read(), [(WEDNESDAY, 3)])


@pytest.mark.parametrize("failing_rename", range(1, 7))
def test_replace_can_be_retried_after_failure_at_any_step(
    spark, tmp_path, monkeypatch, failing_rename
):
    table = PartitionedTable(spark, str(tmp_path), DATED_ROW_SCHEMA, "day")
    table.append(
        make_df(spark, DATED_ROW_SCHEMA, [(MONDAY, 1), (TUESDAY, 1), (WEDNESDAY, 1)])
    )
    df = make_df(spark, DATED_ROW_SCHEMA, [(MONDAY, 2), (TUESDAY, 2)])
    original_rename = filesystem.rename
    call_counter = count(1)

    def rename_or_fail(*args):
        if next(call_counter) == failing_rename:
            raise ConnectionError
        original_rename(*args)

    monkeypatch.setattr(filesystem, "rename", rename_or_fail)
    with pytest.raises(ConnectionError):
        table.replace(df, [MONDAY, TUESDAY], "rerun")
    table.replace(df, [MONDAY, TUESDAY], "rerun")
    assert_same_rows(table.read(), [(MONDAY, 2), (TUESDAY, 2), (WEDNESDAY, 1)])


def test_reads_partition_snapshot_before_given_append(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), DATED_ROW_SCHEMA, "day")
    for value, label in enumerate(["first", "second", "second"]):
        table.append(
            make_df(spark, DATED_ROW_SCHEMA, [(MONDAY, value), (TUESDAY, value)]), label
        )
    assert_same_rows(table.read([MONDAY, WEDNESDAY]), [(MONDAY, 0), (MONDAY, 1)])
    assert_same_rows(table.read([MONDAY], before="second"), [(MONDAY, 0)])


def test_withdrawn_batch_is_hidden_and_its_number_is_not_reused(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), ROW_SCHEMA)
    for label in ("kept", "withdrawn"):
        table.append(make_df(spark, ROW_SCHEMA, [(label, 1)]), label)
    table.withdraw("withdrawn")
    assert (
        collect_rows(table.read())
        == collect_rows(spark.read.parquet(str(tmp_path)).drop("batch"))
        == [("kept", 1)]
    )
    assert table.next_number() == 3


def test_write_split_routes_each_row_to_exactly_one_table(spark, tmp_path):
    df = make_df(spark, ROW_SCHEMA, [("a", 1), ("b", 0), ("c", None)])
    valid_df, rejected_df = write_split(
        df, col("value") > 0, str(tmp_path / "split"), ("good", "bad")
    )
    assert_same_rows(valid_df, [("a", 1)])
    assert_same_rows(rejected_df, [("b", 0), ("c", None)])


def test_write_table_raises_if_path_exists(spark, tmp_path):
    with pytest.raises(Exception, match="already exists"):
        write_table(spark.range(1), str(tmp_path))
