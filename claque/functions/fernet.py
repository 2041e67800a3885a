"""Fernet encryption implemented with Spark expressions.

A token is the URL-safe base64 encoding of a *body* followed by its HMAC-SHA256. The body consists
of the version byte, an 8-byte timestamp, a 16-byte IV and the AES-128-CBC ciphertext.
"""

import base64
import hashlib
import re
import secrets
from dataclasses import dataclass, field

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from claque.functions.keyed_hash import Hmac, secret_as_subquery

_VERSION = b"\x80"
_PREFIX_BYTES = 9
_BLOCK_BYTES = 16
_SIGNATURE_BYTES = 32
_KEY_BYTES = 32
# A base64 string starts with "g[A-P]" if and only if its first decoded byte is the version byte.
_TOKEN_PATTERN = r"\Ag[A-P][\w-]++={0,2}\z"


@dataclass(frozen=True)
class FernetKey:
    """A 16-byte signing key followed by a 16-byte encryption key, both hidden from ``repr``."""

    material: bytes = field(repr=False)

    def __post_init__(self) -> None:
        if not isinstance(self.material, bytes) or len(self.material) != _KEY_BYTES:
            raise ValueError(f"A key must be exactly {_KEY_BYTES} bytes")

    @classmethod
    def of(cls, key: "FernetKey | str | None") -> "FernetKey":
        """Accept a key or its base64 encoding; reject anything else without leaking the value."""
        if isinstance(key, cls):
            return key
        if not key:
            raise ValueError("An encryption key is required")
        if not isinstance(key, str) or not re.fullmatch(r"[A-Za-z0-9_-]{43}=", key):
            raise ValueError(f"A key must be {_KEY_BYTES} bytes in URL-safe base64")
        return cls(base64.urlsafe_b64decode(key))

    @classmethod
    def generate(cls) -> "FernetKey":
        """Generate a random key."""
        return cls(secrets.token_bytes(_KEY_BYTES))

    def fingerprint(self) -> str:
        """Return a short one-way digest that identifies the key and is safe to store."""
        return hashlib.sha256(self.material).hexdigest()[:16]

    def reveal(self) -> str:
        """Return the key as URL-safe base64, for storing in a secret manager."""
        return base64.urlsafe_b64encode(self.material).decode()


Key = FernetKey | str


class Fernet:
    """Creates and decrypts Fernet tokens with a single key."""

    def __init__(self, spark: SparkSession, key: Key):
        material = FernetKey.of(key).material
        self._hmac = Hmac(spark, material[:_BLOCK_BYTES])
        aes_key = secret_as_subquery(spark, material[_BLOCK_BYTES:])
        self._cipher = (aes_key, F.lit("CBC"), F.lit("PKCS"))

    def body(
        self, plaintext: Column, iv: bytes = b"", issued_at: int | None = None
    ) -> Column:
        """Build an unsigned token body. Without ``iv``, each evaluation uses a new random IV."""
        seconds = F.unix_timestamp() if issued_at is None else F.lit(issued_at)
        encrypted = F.aes_encrypt(plaintext.cast("binary"), *self._cipher, F.lit(iv))
        return F.concat(
            F.lit(_VERSION), F.unhex(F.lpad(F.hex(seconds), 16, "0")), encrypted
        )

    def token(self, body: Column) -> Column:
        """Sign and encode a body. It is evaluated twice, so materialize a random body first."""
        encoded = F.base64(F.concat(body, self._hmac.digest(body)))
        return _replace_each(encoded, {"\r\n": "", "+": "-", "/": "_"})

    def open(self, decoded_token: Column) -> Column:
        """Verify and decrypt a decoded token, returning the plaintext bytes or null on failure."""
        body_length = F.length(decoded_token) - _SIGNATURE_BYTES
        signature = F.substring(decoded_token, -_SIGNATURE_BYTES, _SIGNATURE_BYTES)
        encrypted = F.substring(
            decoded_token, _PREFIX_BYTES + 1, body_length - _PREFIX_BYTES
        )
        is_authentic = (
            self._hmac.digest(F.substring(decoded_token, 1, body_length)) == signature
        )
        return F.when(is_authentic, F.try_aes_decrypt(encrypted, *self._cipher))


def decode_token(token: Column) -> Column:
    """Decode a token to bytes, returning null if it is malformed."""
    token_length = F.octet_length(token)
    padding = F.when(token.endswith("=="), 2).when(token.endswith("="), 1).otherwise(0)
    payload_length = (
        F.shiftright(token_length, 2) * 3 - padding - _PREFIX_BYTES - _SIGNATURE_BYTES
    )
    is_well_formed = (
        (token_length % 4 == 0)
        & (payload_length >= 2 * _BLOCK_BYTES)
        & (payload_length % _BLOCK_BYTES == 0)
        & token.rlike(_TOKEN_PATTERN)
    )
    return F.when(
        is_well_formed, F.unbase64(_replace_each(token, {"-": "+", "_": "/"}))
    )


def _replace_each(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
