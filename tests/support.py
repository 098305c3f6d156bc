"""Helpers for building small test warehouses and comparing results with reference SQL."""

from contextlib import ExitStack, contextmanager
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from numpy.testing import assert_allclose
from pyspark.sql.pandas.types import to_arrow_schema

from rollbook.definitions import render_sql_template
from rollbook.sources import schemas

# Each builder returns a (table name, row) pair. The row passes every validation rule by default;
# use ``changes`` to override column values.
_BRANCH = {"city_id": "01", "city_name": "North"}


def student(stu_id, create_time="2015-01-01 09:00:00", **changes):
    row = {
        "stu_id": stu_id,
        "stu_real_name": "Ann",
        "create_time": create_time,
        "is_del": "0",
    }
    return schemas.STUDENTS, _BRANCH | row | changes


def contact(
    stu_id, birth_date="2005-06-07", guardian_name="Pat", phone_hash=1, **changes
):
    row = {"contact_id": 1, "stu_id": stu_id, "birth_date": birth_date}
    row |= {"guardian_name": guardian_name, "phone_hash": phone_hash}
    return schemas.CONTACTS, _BRANCH | row | changes


def teacher(tea_id, create_time="2014-01-01 09:00:00", **changes):
    row = {
        "tea_id": tea_id,
        "tea_name": "Kim",
        "create_time": create_time,
        "tea_state": "0",
    }
    return schemas.TEACHERS, _BRANCH | row | changes


def tutor(tutor_id, create_time="2014-01-01 09:00:00", **changes):
    row = {"tutor_id": tutor_id, "create_time": create_time, "is_freeze": "0"}
    return schemas.TUTORS, _BRANCH | row | changes


def order(stu_id, cla_id, purchased_lessons, reg_time="2016-08-01 12:00:00", **changes):
    row = {
        "stu_id": stu_id,
        "cur_cla_id": cla_id,
        "reg_cuc_cnt": purchased_lessons,
        "reg_time": reg_time,
    }
    return schemas.ENROLMENTS, _BRANCH | row | {"pay_flag": "1"} | changes


def refund(
    stu_id,
    cla_id,
    purchased_lessons,
    refunded_lessons,
    refund_time="2016-09-20 12:00:00",
    **changes,
):
    row = {
        "stu_id": stu_id,
        "rc_cla_id": cla_id,
        "reg_cuc_cnt": purchased_lessons,
        "ret_cuc_cnt": refunded_lessons,
    }
    row |= {"ret_cla_type": "2", "refund_time": refund_time}
    return schemas.REFUNDS, _BRANCH | row | changes


def class_row(cla_id, planned_lessons, start="2016-09-03", **changes):
    row = {
        "cla_id": cla_id,
        "total_cuc_cnt": planned_lessons,
        "cla_s_date": start,
        "tea_id": "t1",
    }
    row |= {
        "class_type": "4",
        "term_id": "1",
        "is_del": "0",
        "is_lvl_can": "0",
        "is_cla_clo": "0",
    }
    for prefix, label in {"venue": "Venue", "subj": "Subject", "lvl": "Level"}.items():
        row |= {
            f"{prefix}_id": f"{prefix[0]}-{cla_id}",
            f"{prefix}_name": f"{label} {cla_id}",
        }
    return schemas.CLASSES, _BRANCH | row | changes


def lesson(cla_id, cuc_no, cuc_date, **changes):
    row = {
        "cla_id": cla_id,
        "cuc_id": f"{cla_id}-{cuc_no}",
        "cuc_no": cuc_no,
        "cuc_date": cuc_date,
    }
    return (
        schemas.LESSONS,
        _BRANCH | row | {"cuc_s_time": "09:00", "tea_id": "t1"} | changes,
    )


def course(cla_id, planned_lessons, start="2016-09-03", **changes):
    """Build a class row and its weekly lesson rows, all assigned to the class's teacher."""
    table, row = class_row(cla_id, planned_lessons, start, **changes)
    lesson_dates = (
        date.fromisoformat(start) + timedelta(weeks=week)
        for week in range(planned_lessons)
    )
    shared_fields = {"city_id": row["city_id"], "tea_id": row["tea_id"]}
    return [
        (table, row),
        *(
            lesson(cla_id, n, str(day), **shared_fields)
            for n, day in enumerate(lesson_dates, 1)
        ),
    ]


def write_table(path, table, rows):
    schema = to_arrow_schema(schemas.ALL_SCHEMAS[table])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([row for t, row in rows if t == table], schema), path
    )


def write_warehouse(folder, rows):
    for table in schemas.ALL_SCHEMAS:
        write_table(folder / f"{table}.parquet", table, rows)
    return folder


@contextmanager
def settings(spark, values):
    """Temporarily override ``spark.sql`` settings, restoring them on exit."""
    with ExitStack() as stack:
        for name, value in values.items():
            stack.callback(
                spark.conf.set, f"spark.sql.{name}", spark.conf.get(f"spark.sql.{name}")
            )
            spark.conf.set(f"spark.sql.{name}", value)
        yield


def rows_of(frame, *columns):
    """Collect a DataFrame's rows as a sorted list of tuples, nulls first."""
    rows = (frame.select(*columns) if columns else frame).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def get_physical_plan(frame):
    """Return a DataFrame's physical plan as a string."""
    return frame._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(folder, **frames):
    """Open a DuckDB connection with the warehouse tables and any given DataFrames as views."""
    connection = duckdb.connect()
    for table in schemas.ALL_SCHEMAS:
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    for name, frame in frames.items():
        connection.register(name, frame.toArrow())
    return connection


def run_sql(folder, sql, **frames):
    """Run a SQL template in DuckDB and return its rows.

    The template may reference SQL definitions, such as ``${student_totals}``.
    """
    return connect_duckdb(folder, **frames).sql(render_sql_template(sql)).fetchall()


def assert_equals_sql(result, sql, folder):
    """Assert that an Arrow table matches the schema and rows of ``sql``, within float tolerance."""
    connection = connect_duckdb(folder)
    actual, expected = connection.from_arrow(result), connection.sql(sql)
    assert list(zip(actual.columns, actual.types)) == list(
        zip(expected.columns, expected.types)
    )
    double_columns = [
        name for name, dtype in zip(actual.columns, actual.types) if dtype == "DOUBLE"
    ]
    exact_columns = [name for name in actual.columns if name not in double_columns]
    order_by = ", ".join(f'"{name}"' for name in exact_columns + double_columns)
    actual, expected = (
        relation.order(order_by).to_arrow_table() for relation in (actual, expected)
    )
    assert actual.num_rows == expected.num_rows
    for name in exact_columns:
        assert actual[name].to_pylist() == expected[name].to_pylist(), name
    for name in double_columns:
        assert actual[name].is_null() == expected[name].is_null(), name
        assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), 1e-9, err_msg=name
        )
