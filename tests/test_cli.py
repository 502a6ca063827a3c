"""Tests for the CLI and the file sources it uses."""

import json

import pytest
from py4j.protocol import Py4JJavaError

from pollhouse.cli import main
from pollhouse.feeds.registry import FEEDS
from pollhouse.plans.registry import JOBS
from pollhouse.reports.publishing import REPORTS
from pollhouse.schemas import parse_schema
from pollhouse.sources.configs import get_effective_entries, read_config_files
from pollhouse.sources.files import list_objects
from tests.support import config, append_to_tables, make_response, collect_sorted_tuples

ENDPOINT = "v2_faction_1_members"


@pytest.fixture
def data(spark, tmp_path):
    return append_to_tables(
        tmp_path / "data",
        api_responses=[
            make_response(
                ENDPOINT,
                {"members": [{"id": 1, "name": "Ash"}, {"id": 2, "name": "O'Hara"}]},
            )
        ],
        collector_configs=[config({ENDPOINT: ("p.d.roster", "replace")})],
    )


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, exit_code=0):
        assert main(list(map(str, args))) == exit_code
        return "".join(capsys.readouterr())

    return run_cli


def test_lists_jobs_and_feeds(run):
    assert [line.split()[0] for line in run("jobs").splitlines()] == list(JOBS)
    assert run("feeds").count(" -> ") == len(FEEDS)


def test_run_single_endpoint(run, data, warehouse):
    command = ("run", "--data", data, "--warehouse", warehouse.folder, "--endpoint")
    assert "|dispatched|1   |2   |" in run(*command, ENDPOINT)
    assert "v2_nothing" in run(*command, "v2_nothing", exit_code=1)


def test_checks_reports_and_sql_read_tables_loaded_by_run(run, tmp_path, warehouse):
    crimes_endpoint = "v2_faction_1_crimes"
    slot = {"position": "Lookout", "user": {"id": 1}, "item_requirement": {"id": 5}}
    rewards = {"money": 900, "payout": {"paid_at": 1748822400}}
    crime = {
        "id": 7,
        "name": "Heist",
        "status": "Successful",
        "slots": [slot],
        "rewards": rewards,
    }
    responses = [
        make_response(ENDPOINT, {"members": [{"id": 1, "name": "Ash"}]}),
        make_response(crimes_endpoint, {"crimes": [crime]}, mode="page"),
    ]
    entries = {
        ENDPOINT: ("p.d.roster", "replace"),
        crimes_endpoint: ("my-project.d.crimes", "replace"),
    }
    data_dir = append_to_tables(
        tmp_path / "data", api_responses=responses, collector_configs=[config(entries)]
    )
    run("run", "--data", data_dir, "--warehouse", warehouse.folder)

    expected = {f"report_{name}": "Heist" for name in REPORTS}
    expected |= {"report_member_activity": "Ash", "recent_rows_check": "[7]"}
    for job, text in expected.items():
        assert text in run("job", job, "--data", warehouse.folder)
    sql_file = tmp_path / "report.sql"
    sql_file.write_text(
        "SELECT m.name || '`a.b.c`' FROM `my-project.d.crimes` JOIN `p.d.roster` m ON slots_user_id = m.id"
    )
    assert "Ash`a.b.c`" in run("sql", sql_file, "--data", warehouse.folder)
    sql_file.write_text("SELECT * FROM `p.d.other`")
    assert "no table p.d.other" in run(
        "sql", sql_file, "--data", warehouse.folder, exit_code=1
    )


def test_run_fails_if_a_table_cannot_be_written(run, data, warehouse):
    warehouse.table("routed_members", parse_schema("other int")).create()
    assert "Feed members: load broke down" in run(
        "run", "--data", data, "--warehouse", warehouse.folder, exit_code=1
    )


def test_run_with_config_files(run, data, warehouse, tmp_path):
    (tmp_path / "one.json").write_text(
        json.dumps(config({ENDPOINT: ("p.d.t", "upsert")}))
    )
    output = run(
        "run",
        "--data",
        data,
        "--warehouse",
        warehouse.folder,
        "--configs",
        tmp_path / "one.json",
    )
    assert "|bad_storage_mode|1   |0   |" in output


def test_refresh_and_show_report(run, data, warehouse):
    run("report", "member_activity", "--warehouse", warehouse.folder, exit_code=1)
    run("job", "refresh_reports", "--data", data, "--warehouse", warehouse.folder)
    output = run("report", "member_activity", "--warehouse", warehouse.folder)
    assert "|Member ID|" in output and "O'Hara" in output


def test_jobs_and_sql_read_a_loaded_warehouse(spark, run, data, warehouse, tmp_path):
    run("job", "load_members", "--data", data, "--warehouse", warehouse.folder)
    profile_command = ("job", "column_profile", "--data", warehouse.folder)
    run(
        *profile_command,
        "--option",
        "table_name=faction_members",
        "--output",
        tmp_path / "profile",
    )
    assert set(
        collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / "profile")), "total_rows"
        )
    ) == {(2,)}
    assert "does not take colour" in run(
        *profile_command, "--option", "colour=red", exit_code=1
    )

    (tmp_path / "report.sql").write_text(
        "SELECT count(*) AS n FROM IDENTIFIER(:roster) WHERE name = :name"
    )
    sql_command = (
        "sql",
        tmp_path / "report.sql",
        "--data",
        warehouse.folder,
        "--table",
    )
    assert "|1  |" in run(
        *sql_command, "roster=faction_members", "--parameter", "name=O'Hara"
    )
    assert "|0  |" in run(
        *sql_command, "roster=faction_members", "--parameter", "name=x' OR 'a' = 'a"
    )
    assert "no table nothing" in run(*sql_command, "roster=nothing", exit_code=1)


def test_import_describe_drop_and_restore(run, warehouse, tmp_path):
    jsonl_file = tmp_path / "lines.json"
    jsonl_file.write_text(
        '{"flag": true, "whole": 1, "mixed": 1, "nested": {"a": [1]}, "void": null}\n{"mixed": 1.5}\n'
    )
    warehouse_args = ("--warehouse", warehouse.folder)
    run("import", jsonl_file, "things", *warehouse_args, "--mode", "empty")
    run("import", jsonl_file, "things", *warehouse_args, "--mode", "empty", exit_code=1)
    run("compact", "things", *warehouse_args)
    run("drop", "things", *warehouse_args)
    run("describe", "things", *warehouse_args, exit_code=1)
    run("restore", "things", 1, *warehouse_args)
    restored_df = warehouse.table("things").read()
    assert (
        restored_df.schema.simpleString()
        == "struct<flag:boolean,mixed:double,nested:string,void:string,whole:bigint>"
    )
    assert restored_df.count() == 2


def test_triage_raw_response_files(run, warehouse, tmp_path):
    (tmp_path / "landed.json").write_text(
        json.dumps(make_response(ENDPOINT, '{"members":\n[]}'), default=str)
    )
    assert "|ok     |1    |" in run(
        "triage", tmp_path / "landed.json", "--warehouse", warehouse.folder
    )


def test_read_config_files(spark, tmp_path):
    (tmp_path / "one.json").write_text(
        json.dumps(config({ENDPOINT: ("p.d.t", None)}), indent=2)
    )
    entries_df = get_effective_entries(read_config_files(spark, str(tmp_path)))
    assert collect_sorted_tuples(entries_df, "endpoint", "storage_mode") == [
        (ENDPOINT, "append")
    ]
    # Deliberately truncated JSON.
    (tmp_path / "two.json").write_text('{"collector_id": 2, "endpoints": [')
    with pytest.raises(Py4JJavaError, match="two.json"):
        read_config_files(spark, str(tmp_path)).collect()


def test_list_objects_filters_by_glob(spark, tmp_path):
    (tmp_path / "2025" / "06").mkdir(parents=True)
    for name in ("2025/06/a.gz", "2025/b.txt"):
        (tmp_path / name).write_text("12345")
    assert collect_sorted_tuples(
        list_objects(spark, str(tmp_path), "*.gz"), "object_path", "size_bytes"
    ) == [(f"file:{tmp_path}/2025/06/a.gz", 5)]
