"""HMAC-SHA256 in Spark expressions, with the secret kept out of query plans."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Block size and the inner and outer pad bytes of HMAC-SHA256 (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def secret_as_subquery(spark: SparkSession, secret: bytes) -> Column:
    """Wrap a secret in a scalar subquery so that tasks receive it as data.

    Spark prints literals in plans, event logs and error messages. The value of a scalar
    subquery appears in none of them.
    """
    return spark.createDataFrame(pa.table({"hidden": [secret]})).scalar()


class Hmac:
    """Computes HMAC-SHA256 signatures of column values with a single secret."""

    def __init__(self, spark: SparkSession, secret: bytes):
        if not isinstance(secret, bytes) or not secret:
            raise ValueError("The secret must be non-empty bytes")
        if len(secret) > _BLOCK_BYTES:
            secret = hashlib.sha256(secret).digest()
        padded_key = secret.ljust(_BLOCK_BYTES, b"\0")
        self._inner = secret_as_subquery(
            spark, bytes(byte ^ _INNER_PAD for byte in padded_key)
        )
        self._outer = secret_as_subquery(
            spark, bytes(byte ^ _OUTER_PAD for byte in padded_key)
        )

    def hex(self, message: Column) -> Column:
        """Sign bytes or a UTF-8 string, returning 64 lowercase hex digits. Nulls propagate."""
        inner_hash = F.unhex(F.sha2(F.concat(self._inner, message.cast("binary")), 256))
        return F.sha2(F.concat(self._outer, inner_hash), 256)

    def digest(self, message: Column) -> Column:
        """Return the signature as 32 bytes."""
        return F.unhex(self.hex(message))
