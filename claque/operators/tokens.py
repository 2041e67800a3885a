"""Encrypt and decrypt columns as Fernet tokens, row by row inside the JVM."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from claque.functions.fernet import Fernet, Key, decode_token
from claque.operators.columns import columns_of_type, evaluate_once

# Placeholder for a missing ID in encrypted files.
MISSING_ID = "nan"


def encrypt_columns(df: DataFrame, columns: Sequence[str], key: Key) -> DataFrame:
    """Encrypt columns as Fernet tokens, casting non-binary values to string and preserving nulls.

    Tokens are non-deterministic and change with every action, so write the result before relying
    on them.
    """
    fernet = Fernet(df.sparkSession, key)
    binary_cols = columns_of_type(df, BinaryType)
    bodies = {
        f"{name}_body": fernet.body(
            F.col(name) if name in binary_cols else F.col(name).cast("string")
        )
        for name in columns
    }
    tokens = {name: fernet.token(F.col(f"{name}_body")) for name in columns}
    return evaluate_once(df, **bodies).withColumns(tokens).drop(*bodies)


class DecryptionResult:
    """Expressions for the result of ``decrypt_columns`` on one column."""

    def __init__(self, name: str, key_count: int):
        self._name = name
        self._attempts = [F.col(f"{name}_under_{index}") for index in range(key_count)]

    @property
    def is_well_formed(self) -> Column:
        """Whether the value is a structurally valid token."""
        return F.col(f"{self._name}_raw").isNotNull()

    @property
    def plaintext(self) -> Column:
        """The decrypted bytes, or null if no key decrypts the token."""
        return F.coalesce(*self._attempts, F.lit(None).cast("binary"))

    @property
    def text(self) -> Column:
        """The plaintext as a string, or null if it is not valid UTF-8."""
        return F.try_validate_utf8(self.plaintext.cast("string"))

    @property
    def plain_id(self) -> Column:
        """The decrypted string, or null if it is the ``MISSING_ID`` placeholder."""
        return F.nullif(self.text, F.lit(MISSING_ID))

    def is_under(self, key_index: int) -> Column:
        """Check whether the key at ``key_index`` was the first to decrypt the token."""
        return self._attempts[key_index].isNotNull()


def decrypt_columns(
    df: DataFrame, columns: Sequence[str], keys: Sequence[Key]
) -> tuple[DataFrame, dict[str, DecryptionResult]]:
    """Decrypt the given columns, trying each key in order.

    Returns the DataFrame with helper columns added, and a ``DecryptionResult`` per column.
    Signatures are verified before decryption, and corrupt tokens do not raise an error.
    """
    if not keys:
        raise ValueError("At least one key is required")
    fernets = [Fernet(df.sparkSession, key) for key in keys]
    df = evaluate_once(
        df, **{f"{name}_raw": decode_token(F.col(name)) for name in columns}
    )
    for index, fernet in enumerate(fernets):
        attempts = {
            f"{name}_under_{index}": F.when(
                DecryptionResult(name, index).plaintext.isNull(),
                fernet.open(F.col(f"{name}_raw")),
            )
            for name in columns
        }
        df = evaluate_once(df, **attempts)
    return df, {name: DecryptionResult(name, len(keys)) for name in columns}
