"""Test the CLI and shared folder resolution."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from assayer import cli
from assayer.catalog import get_all_jobs
from assayer.workspace import output_folder, shared_folder
from tests.support import stored


def test_list_and_describe_commands(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_jobs()
    )
    cli.main(["describe", "passenger_holdout_split"])
    assert "test_share = 0.2" in capsys.readouterr().out


def test_readme_lists_all_jobs():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in get_all_jobs() if f"- `{name}`: " not in readme] == []


def test_runs_job_with_options(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(
        ["run", "narrowest_images", small, "--output", str(tmp_path), "--set", "k=3"]
    )
    assert len(stored(tmp_path, "result")) == 3

    searches_option = 'searches=[{"term": "zelmocoin", "since": "2022-12-01"}]'
    cli.main(
        [
            "run",
            "post_search_archive",
            small,
            "--output",
            str(tmp_path),
            "--set",
            searches_option,
        ]
    )
    assert {row["archive"] for row in stored(tmp_path, "result")} == {"zelmocoin"}


@pytest.mark.parametrize(
    "arguments", [["run", "nothing", "."], ["run", "roc_curve", ".", "--set", "k=3"]]
)
def test_rejects_unknown_jobs_and_options(arguments, capsys):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert " no " in capsys.readouterr().err


def test_missing_table_reports_one_line_error(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    with pytest.raises(SystemExit):
        cli.main(["run", "roc_curve", str(tmp_path)])
    assert (
        capsys.readouterr().err
        == f"roc_curve: {tmp_path} holds neither eval_cases.parquet nor eval_cases.csv.\n"
    )


def test_output_defaults_to_shared_folder(spark):
    assert output_folder(spark, None, "job").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
