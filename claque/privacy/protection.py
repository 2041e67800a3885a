"""Encrypt or pseudonymize tweet identifiers before sharing the data."""

from pyspark.sql import DataFrame

from claque import schemas
from claque.functions.fernet import FernetKey, Key
from claque.functions.keyed_hash import Hmac
from claque.operators.columns import map_columns, replace_in_strings
from claque.operators.posts import REPLY_TARGET
from claque.operators.tokens import encrypt_columns

_IDENTIFIER_COLUMNS = (*schemas.ID_COLUMNS, "username", REPLY_TARGET)
_FREE_TEXT_COLUMNS = ("full_text", "tweet_url", "location_1")


def protect(tweets: DataFrame, key: Key) -> DataFrame:
    """Encrypt the three ID columns and replace apostrophes with double quotes in other strings.

    Encryption is non-deterministic, so equal IDs cannot be matched without the key. This is not
    anonymization: the username, text and URL stay readable. Apostrophes are replaced because some
    downstream consumers interpolate values into SQL.
    """
    normalized_df = replace_in_strings(tweets, "'", '"', but=schemas.ID_COLUMNS)
    return encrypt_columns(normalized_df, schemas.ID_COLUMNS, key)


def pseudonymize(tweets: DataFrame, secret: Key) -> DataFrame:
    """Replace IDs and usernames with HMACs, which still work as grouping and join keys.

    Drops free text, which could re-identify the author, and all columns outside the tweet schema.
    """
    hmac = Hmac(tweets.sparkSession, FernetKey.of(secret).material)
    projected_df = tweets.select(
        *(name for name in schemas.TWEET.names if name not in _FREE_TEXT_COLUMNS)
    )
    return map_columns(projected_df, _IDENTIFIER_COLUMNS, hmac.hex)
