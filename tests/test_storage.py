"""Test source loading, catalog tables, upsert tables and scratch storage."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from rollbook import Database, Warehouse
from rollbook.catalogue import QUERIES
from rollbook.plans.students import student_totals
from rollbook.sources.loading import load_sources
from rollbook.sources.schemas import NATIVE_TYPES, SCHEMAS, TEACHERS, SchemaError
from rollbook.storage.database import InputOverwriteError, TargetMismatchError
from rollbook.storage.files import exists, move
from rollbook.storage.scratch import (
    drop_materialized,
    materialize,
    materialized,
    get_checkpoint_folder,
)
from rollbook.storage.upserts import UpsertTable
from tests.support import order, rows_of, student


def test_loaded_tables_replace_existing_and_are_usable_as_source(
    spark, messy, small, tmp_path
):
    database = Database.at(spark, tmp_path)
    load_sources(spark, messy, target=database)
    load_sources(spark, small, target=database)
    catalog_source = Warehouse.from_catalog(spark, database.name)
    file_source = Warehouse.from_folder(spark, small)
    for table in SCHEMAS:
        assert rows_of(catalog_source[table]) == rows_of(file_source[table])
    assert rows_of(student_totals(spark, catalog_source)) == rows_of(
        student_totals(spark, small)
    )


def test_schema_errors_are_reported_and_nothing_is_loaded(spark, school, tmp_path):
    source = school(student("s"))
    pq.write_table(pa.table({"city_id": [1]}), source / "dw_tutor.parquet")
    database = Database.at(spark, tmp_path)
    with pytest.raises(
        SchemaError, match="dw_tutor.city_id is bigint.*dw_tutor.emp_no is missing"
    ):
        load_sources(spark, source, target=database)
    assert not database.exists("dw_student")


def test_extra_columns_and_column_order_are_ignored(spark, school):
    source = school(student("s"))
    expected = rows_of(Warehouse.from_folder(spark, source)["dw_student"])
    table = pq.read_table(source / "dw_student.parquet").append_column("extra", [[1]])
    pq.write_table(
        table.select(table.column_names[::-1]), source / "dw_student.parquet"
    )
    assert rows_of(Warehouse.from_folder(spark, source)["dw_student"]) == expected


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        ("student_lessons", "dw_regist", "pay_flag"),
        ("student_scope", "dw_regist", "pay_flag"),
        ("approx_active_students", "dw_regist", "pay_flag"),
        ("staff_lessons", "dw_teacher", "tea_state"),
        ("store_class_totals", "dw_curriculum", "cuc_date"),
    ],
)
def test_missing_column_fails_job_before_any_write(
    spark, school, tmp_path, job, table, column
):
    path = school(order("s", "c", 1)) / f"{table}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(column), path)
    with pytest.raises(SchemaError, match=f"{table}.{column} is missing"):
        QUERIES[job](spark, path.parent, work=Database.at(spark, tmp_path))
    assert not list(tmp_path.iterdir())


def test_overwriting_source_is_rejected_before_any_write(spark, small, tmp_path):
    folder = tmp_path / "100% raw"
    database = Database.at(spark, folder)
    load_sources(spark, small, target=database)
    paths_before = set(folder.rglob("*"))
    for job in (
        "load_sources",
        "load_table",
        "clean_sources",
        "erase_deleted_students",
    ):
        for source in (folder, Warehouse.from_catalog(spark, database.name)):
            with pytest.raises(InputOverwriteError):
                QUERIES[job](spark, source, target=database)
    assert set(folder.rglob("*")) == paths_before


@pytest.fixture(scope="module")
def typed(small, tmp_path_factory):
    """Write a copy of the small dataset with native date and timestamp types.

    Teacher timestamps are timezone-naive; all other timestamps are timezone-aware.
    """
    folder = tmp_path_factory.mktemp("typed")
    for table in SCHEMAS:
        data = pq.read_table(small / f"{table}.parquet")
        (column,) = NATIVE_TYPES.keys() & data.column_names
        values = data[column].cast(
            pa.date32() if column.endswith("date") else pa.timestamp("us")
        )
        if column.endswith("time") and table != TEACHERS:
            values = pc.assume_timezone(values, "+14:00")
        pq.write_table(
            data.drop_columns(column).append_column(column, values), folder / table
        )
    return folder


def test_native_types_are_rejected_by_default(spark, typed):
    with pytest.raises(SchemaError, match="dw_regist.reg_time is timestamp"):
        Warehouse.from_folder(spark, typed)["dw_regist"]


def test_replace_changes_rows_schema_and_stamp(spark, tmp_path):
    database = Database.at(spark, tmp_path / "it's a 100% odd name")
    database.replace("t", spark.range(3), stamp="monday")
    assert database.has_stamp("t", "monday")
    replaced_df = database.replace("t", spark.sql("SELECT 'x' AS other"))
    assert [row.asDict() for row in replaced_df.collect()] == [{"other": "x"}]
    assert not database.has_stamp("t", "monday")
    assert (tmp_path / "it's a 100% odd name" / "t" / "_SUCCESS").exists()


def test_overwrite_is_positional_and_preserves_column_names_and_format(spark, tmp_path):
    database = Database.at(spark, tmp_path)
    spark.sql(f"CREATE TABLE {database.name}.t USING ORC AS SELECT 0 AS a, 0 AS b")
    published_df = database.overwrite("t", spark.sql("SELECT 1 AS b, 2 AS a"))
    assert [row.asDict() for row in published_df.collect()] == [{"a": 1, "b": 2}]
    assert all(path.endswith(".orc") for path in published_df.inputFiles())


@pytest.mark.parametrize(
    ("rows", "error"),
    [("SELECT 1, 2", TargetMismatchError), ("SELECT 'x'", AnalysisException)],
)
def test_overwrite_rejects_incompatible_schema(spark, tmp_path, rows, error):
    database = Database.at(spark, tmp_path)
    database.replace("t", spark.range(2))
    with pytest.raises(error):
        database.overwrite("t", spark.sql(rows))
    assert rows_of(database.read("t")) == [(0,), (1,)]


def test_failed_overwrite_leaves_existing_rows_readable(spark, tmp_path):
    database = Database.at(spark, tmp_path / "100% published")
    database.overwrite("t", spark.range(1))
    database.overwrite("t", spark.range(2))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        database.overwrite(
            "t", spark.range(100, numPartitions=4).selectExpr("1 DIV (id - 99)")
        )
    assert rows_of(database.read("t")) == [(0,), (1,)]
    assert database.overwrite("t", spark.range(3)).count() == 3


@pytest.mark.parametrize(("moves", "rows_seen"), [(0, 1), (1, 1), (2, 2)])
def test_interrupted_swap_exposes_one_complete_version(
    spark, tmp_path, moves, rows_seen
):
    database = Database.at(spark, tmp_path)
    database.replace("t", spark.range(1))
    allowed_moves = iter([move] * moves)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            "rollbook.storage.files.move", lambda *args: next(allowed_moves)(*args)
        )
        database.overwrite("t", spark.range(2))
    assert database.read("t").count() == rows_seen
    assert database.overwrite("t", spark.range(3)).count() == 3
    assert {path.name for path in tmp_path.iterdir()} == {"t", "_t.previous"}


def test_upsert_into_folder_skips_materialization(spark, tmp_path, monkeypatch):
    monkeypatch.delattr("rollbook.storage.database.materialize")
    database = Database.at(spark, tmp_path)
    database.replace(
        "t", spark.sql("VALUES (1, 'a'), (2, 'b'), (3, 'c') AS t(key, value)")
    )
    keys = spark.sql("VALUES 2, 3 AS t(key)")
    updates = spark.sql("SELECT 3 AS key, 'd' AS value")
    assert rows_of(database.upsert("t", keys, updates)) == [(1, "a"), (3, "d")]


def test_tables_missing_from_catalog_are_recovered(spark, tmp_path):
    database = Database.at(spark, tmp_path)
    database.replace("t", spark.range(1))
    spark.sql(f"DROP TABLE {database.full_name('t')}")
    assert rows_of(Database.at(spark, tmp_path).read("t")) == [(0,)]
    with pytest.raises(LookupError):
        database.read("unknown")


def test_database_rejects_conflicting_location(spark, tmp_path):
    database = Database.at(spark, tmp_path / "one")
    with pytest.raises(ValueError, match="not at"):
        Database(spark, database.name, tmp_path / "other")


@pytest.fixture
def table(spark, tmp_path):
    schema = "key string, n bigint"
    return UpsertTable(spark, str(tmp_path), schema, ["key"], buckets=1, max_parts=3)


def make_batch(table, *rows):
    return table.spark.createDataFrame(rows, table.schema).coalesce(1)


def test_upsert_replaces_all_rows_for_key_and_treats_nulls_as_equal(table):
    assert table.read().isEmpty()
    table.upsert(make_batch(table, ("a", 1), ("a", 2), ("b", 3), (None, 4)), 0)
    table.upsert(make_batch(table, ("a", 5), (None, 6)), 1)
    table.upsert(make_batch(table, ("a", 7), ("a", 7), ("", 8)), 2)
    assert rows_of(table.read()) == [(None, 6), ("", 8), ("a", 7), ("a", 7), ("b", 3)]


def test_merge_is_idempotent_across_snapshots(table):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    for batch_id in (0, 0, 1, 2, 3, 3, 4):
        table.merge(
            make_batch(table, ("sum", 1), (str(batch_id), 1)), batch_id, sum_by_key
        )
    assert dict(rows_of(table.read())) == dict.fromkeys("01234", 1) | {"sum": 5}
    assert (
        len({Path(path).parent for path in table.read().inputFiles()})
        <= table.max_parts
    )


def test_upsert_rejects_batch_id_reset(table):
    table.upsert(make_batch(table, ("a", 1)), 5)
    with pytest.raises(ValueError, match="checkpoint"):
        table.upsert(make_batch(table, ("a", 2)), 0)


def test_uncommitted_batch_is_not_visible(table, tmp_path):
    table.upsert(make_batch(table, ("a", 1)), 0)
    slot_dir = tmp_path / "bucket=0" / "slot=1"
    slot_dir.mkdir()
    pq.write_table(
        pa.table({"key": ["a"], "n": [2], "_batch": [1]}), slot_dir / "part-0.parquet"
    )
    (tmp_path / "_progress-0.json").write_text('{"first": [0], "ne')
    assert rows_of(table.read()) == [("a", 1)]
    assert table.next_batch() == 1
    table.upsert(make_batch(table, ("b", 3)), 1)
    assert rows_of(table.read()) == [("a", 1), ("b", 3)]


def test_single_key_batch_reads_and_writes_only_its_bucket(table, tmp_path):
    table = replace(table, buckets=8)
    table.upsert(make_batch(table, *((str(n), n) for n in range(100))), 0)
    paths_before = set(tmp_path.glob("*/*/*"))
    updates_df = make_batch(table, ("7", 0))
    matches_df = table.lookup(updates_df.select("key"))
    assert rows_of(matches_df) == [("7", 7)]
    (bucket,) = {Path(path).parents[1].name for path in matches_df.inputFiles()}
    table.upsert(updates_df, 1)
    assert {
        path.parents[1].name for path in paths_before ^ set(tmp_path.glob("*/*/*"))
    } == {bucket}


def test_superseded_parts_do_not_accumulate(table, tmp_path):
    table.upsert(make_batch(table, *((str(n), n) for n in range(100))), 0)
    for batch_id in range(1, 8):
        table.upsert(make_batch(table, ("0", batch_id)), batch_id)
    assert pq.read_table(tmp_path).num_rows <= 100 + table.max_parts
    assert rows_of(table.read())[:2] == [("0", 7), ("1", 1)]


def test_materialize_writes_to_checkpoint_folder(spark):
    paths = materialize(spark.range(3)).inputFiles()
    assert paths and all(
        get_checkpoint_folder(spark).removeprefix("file:") in path for path in paths
    )


def test_materialized_table_is_deleted_on_context_exit(spark):
    with materialized(spark.range(3)) as df:
        paths = df.inputFiles()
        assert df.count() == 3
    assert not any(exists(spark, path) for path in paths)


def test_drop_materialized_ignores_non_scratch_tables(spark, small):
    students_df = Warehouse.from_folder(spark, small)["dw_student"]
    drop_materialized(students_df)
    assert students_df.count() == 5


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_folder(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
