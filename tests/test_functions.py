"""Tests for column functions. The keys and malformed values are synthetic."""

import hmac
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from claque.functions import csv_fields, times
from claque.functions.fernet import Fernet, FernetKey
from claque.functions.keyed_hash import Hmac
from claque.operators.columns import replace_in_strings
from claque.operators.tokens import encrypt_columns, decrypt_columns
from claque.privacy import sample_keys
from claque.sources.dataset import create_local_df
from tests.support import fernet
from tests.support.compare import assert_rows_equal, settings

# The test vector published with the Fernet specification.
VECTOR_KEY = FernetKey.of("cw_0x689RpI-jtRR7oE8h_eQsKImvJapLeSbXpwF4e4=")
VECTOR_TIME = 499162800
VECTOR_TOKEN = (
    "gAAAAAAdwJ6wAAECAwQFBgcICQoLDA0ODy021cpGVWKZ_eEwCGM4BLLF_5CV9dOPmrhuVUPgJobwOz7JcbmrR64jVmpU"
    "4IwqDA=="
)


def apply_to_values(spark, column_fn, values):
    df = create_local_df(spark, zip(values), "value string").select(
        column_fn(F.col("value"))
    )
    return [row[0] for row in df.collect()]


def test_timestamp_parsing_preserves_wall_clock_time(spark):
    timestamps = [
        "Sun Mar 10 02:05:09 +0000 2024",
        "Wed Mar 10 02:05:09 +0700 2024",
        "2024-03-10 02:05:09+07:00",
        "2024-03-10 02:05:09",
    ]
    assert (
        apply_to_values(spark, times.try_parse_timestamp, timestamps)
        == [datetime(2024, 3, 10, 2, 5, 9)] * 4
    )
    subsecond_timestamps = ["2024-02-29 23:59:59.5-03:30", "2024-02-29 23:59:59.000001"]
    parsed = apply_to_values(spark, times.try_parse_timestamp, subsecond_timestamps)
    assert [timestamp.microsecond for timestamp in parsed] == [500_000, 1]


def test_invalid_timestamps_parse_to_null(spark):
    invalid = [
        None,
        "",
        "2023-02-29 10:00:00",
        "Fri Feb 30 10:00:00 +0000 2024",
        "2024-03-10 24:00:00",
        "2024-03-10 10:00:60",
        "2024-03-10T10:00:00",
        "2024-3-10 10:00:00",
        "2024-03-10 10:00:00.1234567",
        "2024-03-10 10:00:00\n",
        " 2024-03-10 10:00:00",
        "0000-00-00 00:00:00",
    ]
    assert apply_to_values(spark, times.try_parse_timestamp, invalid) == [None] * len(
        invalid
    )


def test_strict_parsing_error_includes_invalid_value(spark):
    with pytest.raises(PySparkException, match="Not a valid timestamp_ntz: junk"):
        apply_to_values(
            spark,
            lambda value: csv_fields.parse_value(value, TimestampNTZType()),
            ["junk"],
        )


def test_epoch_micros_ignore_daylight_saving(spark):
    timestamps = [
        "2024-03-10 01:30:00",
        "2024-03-10 02:30:00",
        "1969-12-31 23:59:59.999999",
    ]
    before_dst, in_dst_gap, pre_epoch = apply_to_values(
        spark, lambda v: times.to_epoch_micros(v.cast("timestamp_ntz")), timestamps
    )
    assert (in_dst_gap - before_dst, pre_epoch) == (times.HOUR, -1)


def test_counter_parsing(spark):
    valid = {"3": 3, "3.0": 3, "-1": -1, "007": 7, "9" * 18: 10**18 - 1}
    invalid = ["1.2K", "3.00", "3.5", "+3", " 3", "3\n", "9" * 19, "٣", "1e3", "-"]
    parsed = apply_to_values(spark, csv_fields.try_parse_counter, [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_replacement_only_affects_string_columns(spark):
    df = create_local_df(
        spark, [("it's 'x'", None, 7)], "`a.b` string, c string, d int"
    )
    replaced = replace_in_strings(df, "'", '"')
    assert replaced.columns == df.columns
    assert_rows_equal(replaced, [('it"s "x"', None, 7)])


@pytest.mark.parametrize("secret", [b"k", bytes(range(64)), bytes(range(65))])
def test_hmac_matches_stdlib(spark, secret):
    messages = ["", "ann", "🐝 "]
    expected = [
        hmac.digest(secret, message.encode(), "sha256").hex() for message in messages
    ]
    assert apply_to_values(spark, Hmac(spark, secret).hex, [*messages, None]) == [
        *expected,
        None,
    ]


def test_fernet_matches_spec_test_vector(spark):
    cipher = Fernet(spark, VECTOR_KEY)
    iv = bytes(range(16))
    tokens = apply_to_values(
        spark, lambda v: cipher.token(cipher.body(v, iv, VECTOR_TIME)), ["hello"]
    )
    assert tokens == [VECTOR_TOKEN]
    assert (
        fernet.encrypt(b"hello", VECTOR_KEY.material, iv, VECTOR_TIME) == VECTOR_TOKEN
    )
    assert fernet.decrypt(VECTOR_TOKEN, VECTOR_KEY.material) == "hello"


@pytest.mark.parametrize("optimized", ["true", "false"])
def test_tokens_are_unique_and_valid_with_and_without_optimizations(spark, optimized):
    config_keys = (
        "spark.sql.subexpressionElimination.enabled",
        "spark.sql.codegen.wholeStage",
    )
    df = spark.range(100).select(
        F.lit("same").alias("a"), F.lit("same").alias("b"), "id"
    )
    with settings(spark, dict.fromkeys(config_keys, optimized)):
        encrypted = (
            encrypt_columns(df, ["a", "b", "id"], VECTOR_KEY)
            .filter("a != 'x'")
            .collect()
        )
    assert len({token for row in encrypted for token in row}) == 300
    decrypted = [
        [fernet.decrypt(token, VECTOR_KEY.material) for token in row]
        for row in encrypted
    ]
    assert decrypted == [["same", "same", str(row_id)] for row_id in range(100)]


def test_tampered_or_truncated_tokens_decrypt_to_null(spark):
    token = VECTOR_TOKEN
    tampered = [
        token[:n] + ("w" if token[n] != "w" else "A") + token[n + 1 :]
        for n in range(100)
    ]
    invalid = [*tampered, *(token[:n] for n in range(100)), token + "\n", None]
    df = create_local_df(spark, zip([token, *invalid]), "token string")
    df, decrypted = decrypt_columns(df, ["token"], [sample_keys.OLD_KEY, VECTOR_KEY])
    plaintexts = [row[0] for row in df.select(decrypted["token"].text).collect()]
    assert plaintexts == ["hello", *[None] * len(invalid)]


@pytest.mark.parametrize("key", [None, "", "short", "!" * 43 + "=", b"x" * 32])
def test_rejects_missing_or_malformed_key(key):
    with pytest.raises(ValueError, match="key"):
        FernetKey.of(key)


def test_keys_do_not_leak_into_plans_or_generated_code(spark, capsys):
    key = FernetKey.generate()
    encrypted = encrypt_columns(spark.range(3), ["id"], key.reveal())
    encrypted.collect()
    for mode in ("extended", "formatted", "codegen"):
        encrypted.explain(mode)
    output = (capsys.readouterr().out + repr(key)).lower()
    signing_key = key.material[:16]
    encryption_key = key.material[16:]
    secrets = [
        encryption_key,
        *(bytes(byte ^ pad for byte in signing_key) for pad in (0, 0x36, 0x5C)),
    ]
    assert "aesencrypt" in output
    assert not [secret for secret in secrets if secret.hex() in output]
    assert key.reveal().lower() not in output
