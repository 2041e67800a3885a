"""Test that quarantined records are readmitted exactly once, using only the allowed timestamp formats.

The export data is synthetic.
"""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from claque import cli
from claque.functions.times import ISO, SPREADSHEET, try_parse_timestamp
from claque.jobs.ingest import Snapshot
from claque.jobs.readmit import readmit_records
from claque.schemas import RAW_RECORD
from claque.sources.dataset import create_local_df
from tests.support.compare import assert_rows_equal
from tests.support.faults import stopped_before

RECORDS = [
    "ann,10,2024-03-06 23:05:09,",
    *(f"{name},0,," for name in ("bo", "cy", "di")),
    *["eve,40,2024-03-10T02:30:00Z,glad"] * 2,
    "bo,1,26/03/24 9.41,",
    "cy,1.2K,26/03/24 9.41,",
    "di,500,3h ago,",
]


def test_extra_timestamp_formats_are_parsed_strictly(spark):
    expected = {
        "2024-03-10T02:30:00.5+07:00": datetime(2024, 3, 10, 2, 30, 0, 500_000),
        "2024-03-06T23:05:09": datetime(2024, 3, 6, 23, 5, 9),
        "29/02/00 9.41": datetime(2000, 2, 29, 9, 41),
        "31/12/99 23.59": datetime(2099, 12, 31, 23, 59),
    }
    expected |= dict.fromkeys(
        ["2024-02-30T10:00:00", "2024-03-06t23:05:09", "2024-03-06T24:00:00"]
    )
    expected |= dict.fromkeys(
        ["2024-03-06T23:05:09.1234567", "2024-03-06T23:05:09Z\n", None]
    )
    expected |= dict.fromkeys(
        ["29/02/23 9.41", "6/03/24 9.41", "26/03/24 24.00", "26/03/24 009.41"]
    )
    df = create_local_df(spark, [(text,) for text in expected], "text string")
    parsed = df.select("text", try_parse_timestamp(F.col("text"), [ISO, SPREADSHEET]))
    assert dict(parsed.collect()) == expected


@pytest.mark.parametrize("stop", ["snapshot/_commits", "user_activity/_commits"])
def test_records_are_readmitted_exactly_once_after_failure_and_retry(
    spark, tmp_path, stop
):
    output_dir = str(tmp_path)
    header = "username,retweet_count,created_at,mood"
    records = [(n, "export.csv", header, record) for n, record in enumerate(RECORDS)]
    Snapshot(spark, f"{output_dir}/snapshot").ingest(
        create_local_df(spark, records, RAW_RECORD)
    )
    with stopped_before(stop):
        cli.main(["readmit", output_dir, "--time-format", ISO])

    # Before readmission, ann's 10 exceeded three times the mean of 2.5. The new threshold is 3 * 91 / 5.
    assert_rows_equal(
        readmit_records(spark, output_dir, [ISO, SPREADSHEET]),
        [
            ("ann", 0, None, 10, True, False),
            ("bo", 1, datetime(2024, 3, 26, 9, 41), 1, False, False),
            ("cy", 0, None, 0, False, False),
            ("di", 0, None, 0, False, False),
            ("eve", 2, datetime(2024, 3, 10, 2, 30), 80, False, True),
        ],
    )
    snapshot = Snapshot(spark, f"{output_dir}/snapshot")
    rejected = snapshot.rejected().select("record_id", "reason")
    assert_rows_equal(rejected, [(7, "bad_counter"), (8, "bad_time")])
    assert snapshot.tweets().filter("mood = 'glad'").count() == 2
    published = spark.read.csv(f"{output_dir}/potential_buzzers/latest", header=True)
    assert_rows_equal(published.select("username", "engagement"), [("eve", "80")])
