"""Encrypt raw records on ingestion so that no plaintext snapshot is ever stored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from claque import schemas
from claque.functions.fernet import FernetKey, Key
from claque.operators.records import parse_records, readable, rejected
from claque.privacy.protection import protect
from claque.streaming.runtime import StreamJob


class EncryptedIngestJob(StreamJob):
    """Appends valid records to an encrypted table and quarantines the rest, exactly once.

    Quarantined records are stored as is, including plaintext IDs, and need stricter access control.
    """

    schema = schemas.RAW_RECORD

    def __init__(self, spark: SparkSession, folder: str, key: Key):
        super().__init__(spark, folder)
        self._key = FernetKey.of(key)

    def sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        parsed_df = parse_records(stream_df)
        return {
            "protected": self.append_to(
                "protected", protect(readable(parsed_df), self._key)
            ),
            "quarantine": self.append_to("quarantine", rejected(parsed_df)),
        }

    def result(self) -> DataFrame:
        return self.appended("protected", schemas.INGESTED_TWEET)

    def quarantine(self) -> DataFrame:
        """Return the quarantined records with their rejection reasons."""
        return self.appended("quarantine", schemas.REJECTED_RECORD)
