"""Delete the posts of authors who requested erasure."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claque.functions.fernet import Key
from claque.operators.columns import alias_columns
from claque.operators.posts import filter_not_null
from claque.operators.skew import join_lookup
from claque.operators.tokens import decrypt_columns
from claque.plans.parallel import run_concurrently
from claque.plans.workspace import checkpoint, save, scratch_scope
from claque.sources.tables import Table

log = logging.getLogger(__name__)


class ErasureResult(NamedTuple):
    """One receipt per author, and the ``pending_folders`` of table versions awaiting expiry."""

    receipts: DataFrame
    pending_folders: list[str]

    @property
    def is_complete(self) -> bool:
        """Whether the erased rows are gone from every table version."""
        return not self.pending_folders


@scratch_scope()
def erase_authors(
    requests: DataFrame, snapshot: Table, archive: Table, keys: Sequence[Key]
) -> ErasureResult:
    """Rewrite both tables without the requesting authors and return one receipt per author.

    A receipt counts the author's requests and the rows deleted from each table. Archive rows are
    matched on the decrypted ID, falling back to the raw value because some runs left IDs
    unencrypted. The remaining rows keep their tokens.

    Table versions written by earlier jobs are never deleted here. They are logged and returned, and
    the erasure stays pending until they have been expired.
    """
    authors = (
        filter_not_null(requests, "user_id_str")
        .groupBy(F.col("user_id_str").alias("author"))
        .agg(
            *alias_columns(
                requests=F.count("*"), first_requested_at=F.min("requested_at")
            )
        )
    )
    snapshot_df = snapshot.read()
    archive_df = archive.read()
    decrypted_df, decrypted = decrypt_columns(archive_df, ["user_id_str"], keys)
    author_id = F.coalesce(decrypted["user_id_str"].plain_id, "user_id_str")
    keyed_snapshot_df = snapshot_df.withColumn("author", F.col("user_id_str"))
    keyed_archive_df = decrypted_df.select(
        *archive_df.columns, author_id.alias("author")
    )
    erasure_lookup = save(authors.select("author", F.lit(True).alias("is_erased"))).rows

    def erase_from_table(table: Table, df: DataFrame, count_column: str) -> DataFrame:
        flagged_df = join_lookup(df, erasure_lookup, "author", "left")
        # Null out other authors so that only IDs already in the requests reach the scratch folder.
        flagged_df = save(
            flagged_df.withColumn("author", F.when(F.col("is_erased"), F.col("author")))
        ).rows
        table.replace(
            flagged_df.filter("is_erased IS NULL").select(*df.drop("author").columns)
        )
        table.remove_own_superseded()
        return (
            flagged_df.filter("is_erased")
            .groupBy("author")
            .agg(F.count("*").alias(count_column))
        )

    snapshot_counts, archive_counts = run_concurrently(
        requests.sparkSession,
        lambda: erase_from_table(snapshot, keyed_snapshot_df, "snapshot_rows"),
        lambda: erase_from_table(archive, keyed_archive_df, "archive_rows"),
    )
    receipts = checkpoint(
        authors.join(snapshot_counts, "author", "left")
        .join(archive_counts, "author", "left")
        .fillna(0, ["snapshot_rows", "archive_rows"])
        .withColumnRenamed("author", "user_id_str")
    )
    pending_folders = [*snapshot.superseded(), *archive.superseded()]
    for folder in pending_folders:
        log.warning("The erasure is pending until %s is expired", folder)
    return ErasureResult(receipts, pending_folders)
