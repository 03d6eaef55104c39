"""End-to-end tests for typical CLI workflows."""

import shlex

import pytest

from offerlake.cli import main
from offerlake.jobs import reporting
from offerlake.plans import catalog, inputs
from offerlake.sources.lake import Lake


@pytest.fixture
def run(spark, capsys):
    def run_command(command):
        main(shlex.split(command), spark)
        return capsys.readouterr().out

    return run_command


def test_runs_daily_stages_and_reports_individually(
    spark, run, awkward_dir, model_path, tmp_path
):
    day_args = f"--lake {tmp_path}/lake --day 20240415"
    table_args = f"--table {tmp_path}/table"
    assert "offers=6" in run(
        f"ingest {day_args} --page-log {awkward_dir}/feed_pages.parquet"
    )
    with pytest.raises(SystemExit, match="logged no pages"):
        run(f"ingest {day_args}")
    assert run(f"format {day_args} --feed flat") == "3 offers formatted\n"
    assert "nested|20240415|     3|" in run(f"backfill {day_args} --until 2024-04-16")
    assert run(f"combine {day_args} --model {model_path}") == "6 offers combined\n"
    assert run(f"index {day_args} {table_args}") == "6 offers loaded\n"
    assert run(f"expired {table_args}") == "\n"
    assert (
        run(f"expire-offers {day_args} {table_args}")
        == "2024-04-15: Expiry(loaded=6, archived=0, delete_actions=0)\n"
    )
    assert "absent_effect" in run(f"explain {table_args} --model {model_path}")
    assert run(f"folders {day_args} --zone combined/job").endswith(
        "/fetch_day=2024-04-15\n"
    )
    assert "/formatted/job/" in run(f"expired --lake {tmp_path}/lake --versions-kept 1")
    assert (
        run(f"record-history {day_args} --history {tmp_path}/history")
        == "3 offers recorded\n"
    )
    assert "Twice" in run(f"as-of --history {tmp_path}/history --day 2024-04-16")
    assert run(f"export {day_args}") == "6 documents exported\n"
    assert "Twice" in run(f"sql {day_args} --statement 'SELECT name FROM job'")

    run(f"report --report newest {day_args} {table_args} --output {tmp_path}/newest")
    names = [
        row["name"]
        for row in spark.read.parquet(f"{tmp_path}/newest").orderBy("rank").collect()
    ]
    assert names == [None, "Data Engineer", "Twice"]
    for report_name in reporting.REPORTS:
        reporting.run_report(
            report_name, Lake(spark, f"{tmp_path}/lake"), f"{tmp_path}/table"
        ).collect()


def test_loads_existing_tables_into_lake(run, awkward_dir, tmp_path):
    assert (
        run(f"load-tables --lake {tmp_path} --data {awkward_dir}")
        == "360 raw offers and 62 ratings loaded\n"
    )
    date_range_args = "--day 2024-03-06 --until 2024-03-08"
    assert (
        run(f"usage --lake {tmp_path} {date_range_args}")
        == "2 days summarised, 1 listings ranked\n"
    )


def test_trains_merges_and_validates_models_from_files(
    spark, run, awkward_dir, tmp_path
):
    file_args = f"--file {inputs.export_mean_csv(spark, awkward_dir)}"
    model_args = f"--model {tmp_path}/model"
    (tmp_path / "stop.txt").write_text("The\nour\n")
    assert "RMSE" in run(
        f"train {file_args} --layout means --family lasso --stop-words {tmp_path}/stop.txt {model_args}"
    )
    run(f"train-chunks {file_args} --folder {tmp_path}/chunks --chunk-size 20")
    assert "3 members merged" in run(
        f"merge --folder {tmp_path}/chunks {model_args} --members 3"
    )
    assert "members merged" in run(f"merge --folder {tmp_path}/chunks {model_args}")
    assert "prediction" in run(f"validate {file_args} {model_args}")


def test_queries_and_streams_run_by_name(run, awkward_dir, tmp_path):
    assert len(run("list").splitlines()) == len(catalog.queries())
    assert "constant" in run(f"query --query model_error_summary --data {awkward_dir}")
    assert "caught up" in run(
        f"stream-errors --data {awkward_dir} --checkpoint {tmp_path}/state --table {tmp_path}/t"
    )
