"""End-to-end tests for the CLI, from an empty store to a report."""

import inspect

import pytest

from barograph import cli, schemas
from barograph.reports import REPORTS
from tests.awkward_data import write_dataset
from tests.builders import time_at, make_document, make_response, values


@pytest.fixture
def run(spark, store, capsys, monkeypatch):
    """Provide a function that runs a subcommand on the test store and returns its exit code and output."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args: object) -> tuple[int, str]:
        exit_code = cli.main(
            [*map(str, args), "--root", store.root, "--table", store.table_name]
        )
        captured = capsys.readouterr()
        return exit_code, captured.out + captured.err

    return run_command


def test_ingest_query_and_report_end_to_end(spark, run, tmp_path):
    submissions_path = tmp_path / "locations.csv"
    row = '1,1,2025-01-01T00:00:00Z,"Upper, Town",1.5,2.5' + ",true" * 6
    submissions_path.write_text(",".join(schemas.SUBMISSIONS_SCHEMA) + "\n" + row)
    write_dataset(
        tmp_path,
        fetch_responses=[
            make_response(1, "Upper, Town", time_at(), make_document([-4.5]))
        ],
    )
    responses_path = tmp_path / "fetch_responses.parquet"

    assert run("add-locations", submissions_path)[0] == 0
    exit_code, output = run(
        "ingest", "--recorded", responses_path, "--run-at", "2025-01-01T00:00"
    )
    assert exit_code == 0 and "|loaded" in output

    query = "SELECT temperature_2m_celsius FROM weather_forecast WHERE location_name = :name"
    assert "-4.5" in run("sql", query, "--parameter", "name=Upper, Town")[1]
    run("report", "store_reconciliation", "--output", tmp_path / "report")
    assert values(spark.read.parquet(str(tmp_path / "report")), "status") == ["loaded"]

    exit_code, output = run(
        "ingest", "--recorded", responses_path, "--run-at", "2025-01-01T01:00"
    )
    assert exit_code == 1 and "No location got a good response" in output


def test_report_error_names_missing_input(run):
    exit_code, output = run("report", "fetch_run_health")
    assert exit_code == 1 and "fetch_responses" in output


def test_cli_supports_all_required_report_inputs():
    for report in REPORTS.values():
        parameters = inspect.signature(report).parameters.values()
        required_params = {
            param.name for param in parameters if param.default is param.empty
        }
        assert required_params <= {*cli.REPORT_INPUTS, "now"}
