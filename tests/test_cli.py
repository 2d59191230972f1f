import pytest

from tablestats.cli import main
from tablestats.plans import get_all_jobs
from tablestats.sources.store import Store
from tests.helpers import assert_rows_equal


def test_list_describes_every_job(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_jobs()
    )


def test_run_passes_parameters_and_stores_result(spark, sample_dir, tmp_path):
    main(
        [
            "run",
            "trip_histograms",
            "--input",
            sample_dir,
            "--output",
            str(tmp_path),
            "--set",
            "bins=4",
        ]
    )
    assert Store(spark, str(tmp_path)).read("result").count() == 12


@pytest.mark.parametrize(
    "arguments", [["no_such_job"], ["trip_histograms", "--set", "width=4"]]
)
def test_run_rejects_unknown_jobs_and_parameters(arguments, tmp_path):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--input", str(tmp_path), "--output", str(tmp_path)])


def test_load_applies_csv_dialect_options(spark, tmp_path):
    (tmp_path / "in.csv").write_text("a;b\n1;2,5\n")
    dialect_args = ["--set", "separator=;", "--set", "decimal_mark=,"]
    main(
        [
            "load",
            "text",
            "--files",
            f"{tmp_path}/in.csv",
            "--schema",
            "a int, b double",
            "--output",
            str(tmp_path),
            *dialect_args,
        ]
    )
    assert_rows_equal(Store(spark, str(tmp_path)).read("rows"), [(1, 2.5)])


@pytest.mark.parametrize("table", ["payments", "crimes", "quotes"])
def test_stream_without_input_files_shows_empty_table(
    spark, sample_dir, tmp_path, capsys, table
):
    (tmp_path / "feed").mkdir()
    main(
        [
            "stream",
            table,
            "--feed",
            f"{tmp_path}/feed",
            "--input",
            sample_dir,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert capsys.readouterr().out.count("\n|") == 1
