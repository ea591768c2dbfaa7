import pytest

from rollbook import cli
from rollbook.jobs import JOBS
from tests.support import read_csv_file


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_job_applies_school_filter_and_site_config(messy_dir, tmp_path):
    (tmp_path / "site.toml").write_text('student_domain = "pupils.example"')
    options = [
        "--schools",
        "2",
        "3",
        "--site",
        str(tmp_path / "site.toml"),
        "--save-csv",
        str(tmp_path / "all.csv"),
    ]
    cli.main(["student_account_list", messy_dir, str(tmp_path / "out"), *options])
    records = read_csv_file(tmp_path / "all.csv")[1:]
    assert {record[0] for record in records} == {"2", "3"}
    assert all(record[1].endswith("@pupils.example") for record in records)


def test_streaming_job_accepts_files_per_batch(messy_dir, tmp_path, capsys):
    cli.main(
        [
            "stream_student_findings",
            messy_dir,
            str(tmp_path),
            "--files-per-batch",
            "1",
            "--show",
            "1",
        ]
    )
    assert "first_seen" in capsys.readouterr().out


def test_validation_error_prints_message_and_exits_with_code_2(messy_dir, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["group_cleanup_plan", messy_dir, "--prefix", ""])
    assert exc_info.value.code == 2 and "empty prefix" in capsys.readouterr().err


def test_strict_mode_fails_on_rejected_school(messy_dir, tmp_path, capsys):
    cli.main(["classic_schools", messy_dir, str(tmp_path), "--show", "0"])
    cli.main(["job_notices", str(tmp_path)])
    assert "no_single_principal" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["job_notices", str(tmp_path), "--strict"])
