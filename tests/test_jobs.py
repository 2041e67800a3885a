"""End-to-end tests for the batch jobs. The input exports are synthetic."""

import csv
from pathlib import Path

import pytest

from claque import cli, schemas
from claque.jobs.detect import detect_buzzers
from claque.jobs.ingest import Snapshot
from claque.jobs.join import join_reports
from claque.jobs.reports import Reports
from claque.operators.accounts import user_activity
from claque.plans import workspace
from claque.privacy.sample_keys import CURRENT_KEY
from claque.sources.dataset import read_tweets
from claque.sources.tables import Table
from tests.support import fernet
from tests.support.compare import LARGE_DATA_CONFIG, assert_rows_equal, settings
from tests.support.faults import stopped_before

EXPORT_CSV = """username,id_str,conversation_id_str,full_text,retweet_count,reply_count,created_at,Mood
o'neil,001,001,"it's ""big"",
really",90.0,10,Wed Mar 06 23:05:09 +0700 2024,proud
bea,002,001,hello,1,,2024-03-06 23:06:00,
cal,003,,,1,0,,
dee,004,004,hi,0,1,,
NA,005,005,nameless,500,0,,
eli,006,006,damaged,1.2K,0,,
"""
EXPECTED_BUZZER_ROW = ("o'neil", 1, 90, 10, 100, 100.0, 90.0, 10.0)
EXPECTED_ROW_COUNTS = {
    schemas.USER_ACTIVITY: 4,
    schemas.POTENTIAL_BUZZERS: 1,
    schemas.BUZZERS_USER_ACTIVITY: 1,
    schemas.ENCRYPTED_DATA: 5,
}


@pytest.fixture
def source(tmp_path):
    (tmp_path / "export.csv").write_text(EXPORT_CSV)
    return str(tmp_path / "export.csv")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def scratch(tmp_path, monkeypatch):
    """Redirect intermediate results to a temp directory not shared with other applications."""
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path / "scratch"))
    return tmp_path / "scratch"


def read_published_rows(spark, path):
    """Read a published CSV table in part-file order, bypassing Spark's CSV reader."""
    (data_dir,) = Table(spark, path).folders()
    part_files = sorted(Path(data_dir).glob("part-*.csv"))
    lines_per_file = (
        part.read_bytes().decode().splitlines(keepends=True) for part in part_files
    )
    return [row for lines in lines_per_file for row in csv.DictReader(lines)]


def test_detection_writes_all_outputs_and_overwrites_on_rerun(spark, source, output):
    for _ in range(2):
        assert_rows_equal(
            detect_buzzers(spark, source, output, CURRENT_KEY), [EXPECTED_BUZZER_ROW]
        )

    activity = read_published_rows(spark, f"{output}/user_activity")
    assert [row["username"] for row in activity] == ["o'neil", "bea", "dee", "cal"]
    assert list(activity[0]) == schemas.ACTIVITY_REPORT.names
    rejected_records = Snapshot(spark, f"{output}/snapshot").rejected()
    assert_rows_equal(rejected_records.select("reason"), [["bad_counter"]])

    rows = read_published_rows(spark, f"{output}/encrypted_data")
    rows_by_id = {
        fernet.decrypt(row["id_str"], CURRENT_KEY.material): row for row in rows
    }
    assert (len(rows), sorted(rows_by_id)) == (5, ["001", "002", "003", "004", "005"])
    assert list(rows_by_id["001"]) == [*schemas.TWEET.names, "mood"]
    assert rows_by_id["001"]["username"] == 'o"neil'
    assert rows_by_id["001"]["full_text"] == 'it"s "big",\nreally'
    assert rows_by_id["003"]["conversation_id_str"] == ""


def test_detection_resumes_from_failed_stage(spark, source, output):
    with stopped_before("encrypted_data/_commits"):
        detect_buzzers(spark, source, output, CURRENT_KEY)
    committed_paths = [f"{output}/snapshot", f"{output}/user_activity"]
    dirs_before = [Table(spark, path).folders() for path in committed_paths]
    assert_rows_equal(
        detect_buzzers(spark, source, output, CURRENT_KEY), [EXPECTED_BUZZER_ROW]
    )
    assert [Table(spark, path).folders() for path in committed_paths] == dirs_before
    assert len(read_published_rows(spark, f"{output}/encrypted_data")) == 5


def test_changed_source_starts_new_run_with_reports_at_stable_path(
    spark, source, output, scratch
):
    with stopped_before("encrypted_data/_commits"):
        detect_buzzers(spark, source, output, CURRENT_KEY)
    Path(source).write_text(EXPORT_CSV.replace("o'neil", "zed"))
    assert_rows_equal(
        detect_buzzers(spark, source, output, CURRENT_KEY),
        [("zed", *EXPECTED_BUZZER_ROW[1:])],
    )
    latest_report = spark.read.csv(f"{output}/potential_buzzers/latest", header=True)
    assert_rows_equal(latest_report.select("username"), [["zed"]])
    assert scratch.exists() and not list(scratch.glob("saved-*"))


def test_detection_without_a_key_writes_nothing(spark, source, output):
    with pytest.raises(ValueError, match="key is required"):
        detect_buzzers(spark, source, output, None)
    assert not Path(output).exists()


def test_reports_are_sorted_across_part_files(spark, sample_dir, output):
    with settings(spark, LARGE_DATA_CONFIG):
        reports = Reports(spark, output)
        activity = user_activity(read_tweets(spark, sample_dir))
        numbered_rows = (
            reports.publish_activity(activity).orderBy("report_row").collect()
        )
        standalone_rows = read_published_rows(spark, reports.activity.path)
        reports.publish(activity)
    assert [row["username"] for row in standalone_rows] == [
        row.username for row in numbered_rows
    ]
    assert read_published_rows(spark, reports.activity.path) == standalone_rows
    usernames = [
        row["username"] for row in read_published_rows(spark, reports.buzzers.path)
    ]
    assert len(usernames) > 3
    assert usernames == sorted(usernames)


def test_join_raises_for_missing_report_checking_buzzers_first(spark, tmp_path):
    paths = [
        str(tmp_path / name) for name in ("buzzers.csv", "activity.csv", "joined.csv")
    ]
    with pytest.raises(FileNotFoundError, match="buzzers.csv"):
        join_reports(spark, *paths)
    Path(paths[0]).touch()
    with pytest.raises(FileNotFoundError, match="activity.csv"):
        join_reports(spark, *paths)


def test_join_accepts_plain_csv_files_and_shows_twenty_rows(spark, tmp_path, capsys):
    usernames = [f"{number:03d}" for number in range(25)]
    reports = {
        "buzzers.csv": (schemas.BUZZER_REPORT, "0,5.0,1.0,6.0,inf,inf,"),
        "activity.csv": (schemas.ACTIVITY_REPORT, "2,7,1,8,4.0"),
    }
    for file_name, (schema, metrics) in reports.items():
        lines = [",".join(schema.names), *(f"{name},{metrics}" for name in usernames)]
        (tmp_path / file_name).write_text("\n".join(lines))
    join_reports(
        spark, *(str(tmp_path / file_name) for file_name in (*reports, "joined.csv"))
    )

    header, *lines = (tmp_path / "joined.csv").read_text().splitlines()
    assert header.split(",") == schemas.JOINED_REPORT.names
    assert lines == [f"{name},0,5,1,6,,,,2,7,1,8,4.0" for name in usernames]
    assert {path.name for path in tmp_path.iterdir()} == {*reports, "joined.csv"}
    assert capsys.readouterr().out.count("4.0|") == 20


def test_query_command_never_uses_sample_keys(spark, sample_dir, output, monkeypatch):
    monkeypatch.delenv("CLAQUE_KEY", raising=False)
    assert cli.main(["query", "protect_tweets", sample_dir]) == cli.EXIT_BAD_INPUT
    assert (
        cli.main(["query", "hourly_activity", sample_dir, "--publish", output, "--csv"])
        == 0
    )
    assert len(read_published_rows(spark, output)) == 48
