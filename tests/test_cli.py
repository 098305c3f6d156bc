"""End-to-end CLI tests, from loading source tables to reading a published report."""

import pytest

from rollbook.catalogue import QUERIES
from rollbook.cli import main


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_load_publish_and_look_up(run, small, tmp_path):
    path_args = ["--work", tmp_path / "work", "--target", tmp_path / "target"]
    assert "stu_real_name" in run("load", "--source", small, "--target", "catalog:raw")
    run(
        "publish",
        "--source",
        "catalog:raw",
        *path_args,
        "--as-of",
        "2018-01-01",
        "--only",
        "staff",
    )
    assert run("show", "staff", *path_args[2:]).startswith("3 rows")
    assert "01u1" in run("show", "staff", *path_args[2:], "--name", "oa")
    assert "inserted" in run("refresh", "staff", "--source", "catalog:raw", *path_args)
    assert run("show", "staff", *path_args[2:]).startswith("4 rows")


def test_erase_purges_a_loaded_database(run, spark, small, tmp_path):
    run("load", "--source", small, "--target", tmp_path)
    assert "erased_rows" in run("erase", "--target", tmp_path)
    assert spark.read.parquet(f"{tmp_path}/dw_student").count() == 4


def test_query_writes_full_result(run, spark, small, tmp_path):
    output_dir = tmp_path / "result"
    rule_args = ["--refund-bounds", "exclusive"]
    run(
        "query", "refund_lessons", "--source", small, *rule_args, "--output", output_dir
    )
    assert spark.read.parquet(str(output_dir)).count() == 2


def test_stream_processes_available_landing_files(run, spark, small, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "live"
    spark.read.parquet(f"{small}/dw_regist.parquet").write.parquet(
        f"{landing_dir}/dw_regist/monday"
    )
    run(
        "stream",
        "student_scope",
        "--source",
        small,
        "--landing",
        landing_dir,
        "--folder",
        output_dir,
    )
    assert spark.read.parquet(f"{output_dir}/table").count() == 6


@pytest.mark.parametrize(
    ("command", "place"),
    [
        ("backfill", "--folder"),
        ("export", "--folder"),
        ("memberships", "--folder"),
        ("clean", "--target"),
        ("quarantine", "--target"),
    ],
)
def test_jobs_write_to_specified_output_path(run, small, tmp_path, command, place):
    run(command, "--source", small, place, tmp_path)
    assert list(tmp_path.rglob("part-*"))


def test_list_describes_every_query(run):
    assert [line.split()[0] for line in run("list").splitlines()] == list(QUERIES)
