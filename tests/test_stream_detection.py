"""Test streaming detection on synthetic CSV files."""

import gzip

from claque.jobs.reports import Reports
from claque.privacy.sample_keys import CURRENT_KEY
from claque.sources.tables import CsvTable, Table
from claque.streaming.detection import start_detection_stream
from claque.streaming.runtime import AVAILABLE_NOW
from tests.support import fernet
from tests.support.compare import assert_rows_equal
from tests.support.faults import stopped_before


def test_files_are_processed_exactly_once_after_mid_batch_failure(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()

    def run_stream():
        start_detection_stream(
            spark, str(landing_dir), output_dir, CURRENT_KEY, AVAILABLE_NOW
        ).awaitTermination()
        flagged = Reports(spark, output_dir).flagged_activity()
        return flagged.select("username", "tweet_count", "engagement", "is_buzzer")

    first_csv = 'username,reply_count,id_str,full_text\nann,9,1,"it\'s\nme"\nbo,,2,\ncy,,3,\ndi,,4,'
    (landing_dir / "day [1].csv").write_text(first_csv)
    inactive_rows = [("cy", 0, 0, False), ("di", 0, 0, False)]
    assert_rows_equal(
        run_stream(), [("ann", 1, 9, True), ("bo", 0, 0, False), *inactive_rows]
    )

    second_csv = "\ufeffRETWEET_COUNT,id_str,username\r\n90,5,bo\r\nmany,6,cy\r\n"
    (landing_dir / "day 2.csv.gz").write_bytes(gzip.compress(second_csv.encode()))
    with stopped_before("encrypted_data/_commits"):
        run_stream()
    assert_rows_equal(
        run_stream(), [("ann", 1, 9, False), ("bo", 0, 90, True), *inactive_rows]
    )

    encrypted = CsvTable(spark, f"{output_dir}/encrypted_data").read().collect()
    decrypted = [
        (fernet.decrypt(row.id_str, CURRENT_KEY.material), row.full_text)
        for row in encrypted
    ]
    assert_rows_equal(
        decrypted, [("1", 'it"s\nme'), *((str(n), None) for n in range(2, 6))]
    )
    assert_rows_equal(
        Table(spark, f"{output_dir}/rejected").read().select("csv_record"),
        [["many,6,cy"]],
    )
