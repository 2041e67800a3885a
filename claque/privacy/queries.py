"""Run the privacy jobs on a dataset folder. The source dataset is never modified."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claque.functions.fernet import Key
from claque.plans.parallel import parallel_map
from claque.plans.sizing import ensure_parallelism
from claque.plans.workspace import new_scratch_path
from claque.privacy import archive, sample_keys
from claque.privacy.erasure import erase_authors
from claque.privacy.protection import protect, pseudonymize
from claque.sources.dataset import read_table, read_tweets
from claque.sources.tables import CsvTable, Table


def protect_tweets(
    spark: SparkSession, data_dir: str, key: Key = sample_keys.CURRENT_KEY
) -> DataFrame:
    """Export the tweets as CSV with IDs encrypted and apostrophes replaced; return the export."""
    export_table = CsvTable(spark, new_scratch_path(spark, "protected"))
    export_table.replace(protect(ensure_parallelism(read_tweets(spark, data_dir)), key))
    return export_table.read()


def pseudonymize_tweets(
    spark: SparkSession, data_dir: str, pseudonym_key: Key = sample_keys.PSEUDONYM_KEY
) -> DataFrame:
    """Export the tweets with deterministic pseudonyms that analysts can group and join on."""
    export_table = Table(spark, new_scratch_path(spark, "pseudonymous"))
    export_table.replace(
        pseudonymize(ensure_parallelism(read_tweets(spark, data_dir)), pseudonym_key)
    )
    return export_table.read()


def decrypt_archive(
    spark: SparkSession,
    data_dir: str,
    key: Key = sample_keys.CURRENT_KEY,
    old_key: Key = sample_keys.OLD_KEY,
) -> DataFrame:
    """Return the archive with its IDs decrypted wherever one of the keys matches."""
    return archive.decrypt(_read_archive(spark, data_dir), [key, old_key])


def token_audit(
    spark: SparkSession,
    data_dir: str,
    key: Key = sample_keys.CURRENT_KEY,
    old_key: Key = sample_keys.OLD_KEY,
) -> DataFrame:
    """Count tokens by encryption key, invalid tokens and exposed IDs, per run and ID column."""
    return archive.audit(
        _read_archive(spark, data_dir), {"old_key": old_key, "current_key": key}
    )


def rotate_archive_key(
    spark: SparkSession,
    data_dir: str,
    key: Key = sample_keys.CURRENT_KEY,
    old_key: Key = sample_keys.OLD_KEY,
    next_key: Key = sample_keys.NEXT_KEY,
) -> DataFrame:
    """Write a copy of the archive re-encrypted with ``next_key``, so earlier keys can be retired."""
    rotated_table = Table(spark, new_scratch_path(spark, "rotated"))
    rotated_table.replace(
        archive.rotate(_read_archive(spark, data_dir), [key, old_key], next_key)
    )
    return rotated_table.read()


def merge_into_archive(
    spark: SparkSession,
    data_dir: str,
    key: Key = sample_keys.CURRENT_KEY,
    old_key: Key = sample_keys.OLD_KEY,
) -> DataFrame:
    """Append new tweets to a copy of the archive and return its row count per tweet."""
    archive_table = _copy_table(spark, data_dir, "encrypted_tweets")
    now = datetime.now()
    archive.append_new_tweets(
        archive_table, read_tweets(spark, data_dir), [key, old_key], now
    )
    return archive.count_copies(archive_table.read(), [key, old_key], now)


def erase_accounts(
    spark: SparkSession,
    data_dir: str,
    key: Key = sample_keys.CURRENT_KEY,
    old_key: Key = sample_keys.OLD_KEY,
) -> DataFrame:
    """Erase the requesting authors from copies of the tweets and the archive; return receipts."""
    table_copies = parallel_map(
        spark,
        lambda name: _copy_table(spark, data_dir, name),
        ["tweets", "encrypted_tweets"],
    )
    requests = read_table(spark, data_dir, "erasure_requests")
    return erase_authors(requests, *table_copies, [key, old_key]).receipts


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "encrypted_tweets"))


def _copy_table(spark: SparkSession, data_dir: str, name: str) -> Table:
    table_copy = Table(spark, new_scratch_path(spark, name))
    table_copy.replace(ensure_parallelism(read_table(spark, data_dir, name)))
    return table_copy
