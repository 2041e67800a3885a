"""Decrypt, audit, rotate keys for and append to the archive of protected tweets.

``keys`` lists all candidate decryption keys, most likely first. No function in this module
writes a decrypted ID to storage.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claque import schemas
from claque.functions.fernet import Key
from claque.functions.times import time_literal
from claque.operators.columns import alias_columns
from claque.operators.ordering import max_row_per_key
from claque.operators.posts import filter_not_null
from claque.operators.tokens import (
    MISSING_ID,
    DecryptionResult,
    encrypt_columns,
    decrypt_columns,
)
from claque.privacy.protection import protect
from claque.sources.tables import Table


def decrypt(archive: DataFrame, keys: Sequence[Key]) -> DataFrame:
    """Decrypt the ID columns. Undecryptable tokens become null and count in ``unopened_tokens``."""
    df, decrypted = decrypt_columns(archive, schemas.ID_COLUMNS, keys)
    failures = [
        F.col(name).isNotNull() & result.plaintext.isNull()
        for name, result in decrypted.items()
    ]
    return (
        df.withColumn("unopened_tokens", _count_true(failures))
        .withColumns({name: result.plain_id for name, result in decrypted.items()})
        .select(*archive.columns, "unopened_tokens")
    )


def audit(archive: DataFrame, keys: Mapping[str, Key]) -> DataFrame:
    """Count tokens encrypted with each named key, and invalid tokens, per run and ID column.

    ``missing_ids`` counts tokens that decrypt to the missing-ID placeholder. ``exposed_ids`` counts
    tokens whose ID is leaked in plaintext by the row's URL.
    """
    df, decrypted = decrypt_columns(archive, schemas.ID_COLUMNS, list(keys.values()))

    def audit_column(name: str, result: DecryptionResult) -> Column:
        checks = {
            "null_tokens": F.col(name).isNull(),
            "malformed": F.col(name).isNotNull() & ~result.is_well_formed,
            **{label: result.is_under(index) for index, label in enumerate(keys)},
            "unverified": result.is_well_formed & result.plaintext.isNull(),
            "missing_ids": result.text == MISSING_ID,
            "exposed_ids": (result.plain_id != "")
            & F.col("tweet_url").contains(result.plain_id),
        }
        counts = {label: F.count_if(condition) for label, condition in checks.items()}
        return F.struct(*alias_columns(column_name=F.lit(name), **counts))

    column_metrics = F.array(
        *(audit_column(name, result) for name, result in decrypted.items())
    )
    return (
        df.groupBy("run_at")
        .agg(column_metrics.alias("ids"))
        .select("run_at", F.inline("ids"))
    )


def rotate(archive: DataFrame, keys: Sequence[Key], next_key: Key) -> DataFrame:
    """Re-encrypt all decryptable tokens with ``next_key`` and count them in ``rotated_tokens``.

    Undecryptable values are left unchanged in case their key is recovered later.
    """
    archive = archive.drop("rotated_tokens")
    df, decrypted = decrypt_columns(archive, schemas.ID_COLUMNS, keys)
    plaintexts = {
        f"{name}_fresh": result.plaintext for name, result in decrypted.items()
    }
    return (
        encrypt_columns(df.withColumns(plaintexts), list(plaintexts), next_key)
        .withColumn(
            "rotated_tokens",
            _count_true([F.col(name).isNotNull() for name in plaintexts]),
        )
        .withColumns({name: F.coalesce(f"{name}_fresh", name) for name in decrypted})
        .select(*archive.columns, "rotated_tokens")
    )


def archived_ids(archive: DataFrame, keys: Sequence[Key]) -> DataFrame:
    """Return the plaintext ``id_str`` and the ``run_at`` of each row with a recoverable tweet ID."""
    df, decrypted = decrypt_columns(archive, ["id_str"], keys)
    return filter_not_null(
        df.select(decrypted["id_str"].plain_id.alias("id_str"), "run_at"), "id_str"
    )


def append_new_tweets(
    archive: Table, tweets: DataFrame, keys: Sequence[Key], run_at: datetime
) -> None:
    """Append the latest fetch of each tweet not yet archived, encrypting with the first key.

    Encryption is non-deterministic, so archived IDs are decrypted on the fly for comparison. The
    append is a single commit and is idempotent.
    """
    archive_df = archive.read()
    df, decrypted = decrypt_columns(archive_df, ["id_str"], keys)
    existing_ids = df.select(decrypted["id_str"].text.alias("id_str")).distinct()
    latest_df = max_row_per_key(
        filter_not_null(tweets, "id_str"), ["id_str"], ["fetched_at"]
    )
    new_df = protect(
        latest_df.join(existing_ids, "id_str", "left_anti"), keys[0]
    ).withColumns(
        {
            "created_at": F.col("created_at").cast("string"),
            "run_at": time_literal(run_at),
        }
    )
    aligned_df = archive_df.limit(0).unionByName(new_df, allowMissingColumns=True)
    archive.append(aligned_df.select(*archive_df.columns))


def count_copies(
    archive: DataFrame, keys: Sequence[Key], run_at: datetime
) -> DataFrame:
    """Count archive rows per tweet and flag the tweets added by the run at ``run_at``."""
    is_added = F.bool_and(F.col("run_at") == time_literal(run_at))
    ids = archived_ids(archive, keys)
    return ids.groupBy("id_str").agg(
        *alias_columns(copies=F.count("*"), is_added=is_added)
    )


def _count_true(conditions: Sequence[Column]) -> Column:
    return sum(condition.cast("int") for condition in conditions)
