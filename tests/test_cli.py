import pytest

from tests.builders import make_complete_record, write_files
from tests.comparison import collect_rows
from wardline.cli import main


def test_cli_commands_end_to_end(spark, tmp_path, table, capsys, caplog):
    raw_dir = str(tmp_path / "raw")
    processed_dir = str(tmp_path / "processed")
    write_files(
        tmp_path / "feed",
        {"1.json": [make_complete_record(state=" Brix")] * 2, "2.json": []},
    )
    storage_args = ["--raw", raw_dir, "--processed", processed_dir, "--table", table]

    def run_cli(*args):
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    assert "fips_code" in run_cli("provision", "--table", table)
    assert "Brix" in run_cli(
        "cycle",
        "--url",
        (tmp_path / "feed").as_uri() + "/{page}.json",
        "--parallelism",
        2,
        *storage_args,
    )
    assert "Landed 2 record(s) from 2 page(s)" in caplog.text
    assert run_cli("validate", *storage_args).count("passed") == 7
    assert run_cli("dashboard", "--table", table, "--state", "Brix").count("Brix") == 7
    assert "page_1_" in run_cli("inventory", "--folder", raw_dir)

    run_cli(
        "incremental",
        "--raw",
        raw_dir,
        "--processed",
        tmp_path / "growing",
        "--checkpoint",
        tmp_path / "checkpoint",
    )
    run_cli(
        "follow",
        "--raw",
        raw_dir,
        "--archive",
        tmp_path / "followed",
        "--checkpoint",
        tmp_path / "place",
    )
    assert (
        collect_rows(spark.read.parquet(str(tmp_path / "followed")).select("state"))
        == [(" Brix",)] * 2
    )
    run_cli("compact", "--raw", raw_dir, "--archive", tmp_path / "archive")
    run_cli(
        "export",
        "--processed",
        processed_dir,
        "--connector",
        "orc",
        "--option",
        f"path={tmp_path / 'outside'}",
    )
    assert spark.read.parquet(str(tmp_path / "growing")).count() == 2
    assert spark.read.orc(str(tmp_path / "outside")).count() == 2
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "archive")).select("copies")
    ) == [(2,)]

    write_files(tmp_path / "raw", {"interrupted.json": ""})
    run_cli("refresh", *storage_args)
    with pytest.raises(SystemExit):
        run_cli("validate", *storage_args)
    assert "FAILED  raw_valid: 1" in capsys.readouterr().out


def test_report_writes_to_output_directory(spark, tmp_path, data_dirs):
    main(
        [
            "--output",
            str(tmp_path / "out"),
            "report",
            "null_profile",
            "--data-dir",
            data_dirs["small"],
        ],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 22
