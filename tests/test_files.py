"""Safe replacement, nanosecond reads and the warehouse loads."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlake.sources import files
from orderlake.sources.files import read_nanosecond_parquet, replace_parquet, rewrite_parquet
from orderlake.sources.jdbc import swap_statements
from orderlake.sources.warehouse import (
    ParquetTable,
    load_warehouse,
    load_warehouse_atomic,
    read_warehouse,
)


def test_failed_rewrite_keeps_the_original(spark, scratch):
    path = os.path.join(scratch, "t")
    spark.range(5).write.parquet(path)
    broken = spark.read.parquet(path).withColumn(
        "id", F.when(F.col("id") == 3, F.raise_error(F.lit("boom"))).otherwise(F.col("id"))
    )
    with pytest.raises(Exception, match="boom"):
        replace_parquet(spark, broken, path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [0, 1, 2, 3, 4]
    assert [n for n in os.listdir(scratch) if "staging" in n] == []


@pytest.mark.parametrize("failing_step", [1, 2, 3])
def test_failed_move_leaves_one_complete_table(spark, scratch, monkeypatch, failing_step):
    path = os.path.join(scratch, "t")
    spark.range(5).write.parquet(path)
    move, steps = files.move_folder, []

    def failing(spark, source, target):
        steps.append(source)
        if len(steps) == failing_step:
            raise OSError("no move")
        move(spark, source, target)

    monkeypatch.setattr(files, "move_folder", failing)
    with pytest.raises(OSError, match="no move"):
        replace_parquet(spark, spark.range(7), path)
    assert spark.read.parquet(path).count() == 5
    assert os.listdir(scratch) == ["t"]


class Killed(BaseException):
    """Ends a job the way a lost driver does: no error handling runs."""


@pytest.mark.parametrize("steps_done", range(6))
def test_job_stopped_after_any_step_leaves_a_complete_table(spark, scratch, monkeypatch, steps_done):
    path, done = os.path.join(scratch, "t"), []
    spark.range(5).write.parquet(path)

    def until_killed(step):
        def run(*args, **kwargs):
            if len(done) == steps_done:
                raise Killed
            result = step(*args, **kwargs)
            done.append(step.__name__)
            return result
        return run

    with monkeypatch.context() as m:
        for name in ("write_parquet", "move_folder", "remove_own_folder"):
            m.setattr(files, name, until_killed(getattr(files, name)))
        if steps_done < 5:
            with pytest.raises(Killed):
                replace_parquet(spark, spark.range(7), path)
        else:
            replace_parquet(spark, spark.range(7), path)
    committed = done.count("move_folder") > 0
    assert files.open_parquet(spark, path).count() == (7 if committed else 5)
    assert rewrite_parquet(spark, path, lambda df: df.union(df)) == (14 if committed else 10)
    assert spark.read.parquet(path).count() == (14 if committed else 10)


def test_in_place_rewrite(spark, scratch):
    path = os.path.join(scratch, "t")
    spark.range(4).write.parquet(path)
    rows = rewrite_parquet(spark, path, lambda df: df.withColumn("id", F.col("id") * 10))
    assert rows == 4
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [0, 10, 20, 30]


def test_nanosecond_parquet_is_truncated_to_micros(spark, scratch):
    ns = [
        1_506_941_793_123_456_789,  # 2017-10-02 10:56:33.123456789
        -1,  # one nanosecond before 1970
        None,
        -6_106_060_800_000_000_000 + 999,  # 1776-07-04 plus 999 ns
    ]
    table = pa.table(
        {"order_id": ["a", "b", "c", "d"], "ts": pa.array(ns, pa.timestamp("ns"))}
    )
    path = os.path.join(scratch, "ns.parquet")
    pq.write_table(table, path)
    got = {r.order_id: r.ts for r in read_nanosecond_parquet(spark, path, ["ts"]).collect()}
    assert got == {
        "a": dt.datetime(2017, 10, 2, 10, 56, 33, 123456),
        "b": dt.datetime(1969, 12, 31, 23, 59, 59, 999999),
        "c": None,
        "d": dt.datetime(1776, 7, 4),
    }


def test_loading_twice_leaves_one_copy(spark, scratch):
    target = ParquetTable(os.path.join(scratch, "wh"))
    df = spark.createDataFrame([("o1", None), ("o2", "x")], "order_id string, v string")
    assert load_warehouse(df, target) == 2
    assert load_warehouse(df, target) == 2
    assert sorted((tuple(r) for r in read_warehouse(spark, target).collect()), key=str) == [
        ("o1", None),
        ("o2", "x"),
    ]


def test_atomic_load_switches_versions(spark, scratch):
    table = "wh_atomic_test"
    first = spark.createDataFrame([("o1",)], "order_id string")
    second = spark.createDataFrame([("o2",), ("o3",)], "order_id string")
    load_warehouse_atomic(spark, first, table, scratch)
    old_location = spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'").first()[1]
    assert [r.order_id for r in spark.table(table).collect()] == ["o1"]
    load_warehouse_atomic(spark, second, table, scratch)
    assert sorted(r.order_id for r in spark.table(table).collect()) == ["o2", "o3"]
    # The previous version stays complete for readers still scanning it.
    assert [r.order_id for r in spark.read.parquet(old_location).collect()] == ["o1"]
    load_warehouse_atomic(spark, second.selectExpr("order_id", "1 AS added"), table, scratch)
    assert {r.added for r in spark.table(table).collect()} == {1}
    spark.sql(f"DROP TABLE {table}")


def test_database_swap_renames_within_the_schema():
    assert swap_statements("shop.orders_1f", "shop.orders") == [
        "DROP TABLE IF EXISTS shop.orders", "ALTER TABLE shop.orders_1f RENAME TO orders"]
