"""Tests for consistent, format-preserving pseudonymization. All PII and keys are synthetic."""

import re
from datetime import date
from ipaddress import IPv6Address

import pytest
from hypothesis import given
from hypothesis import strategies as st

from claque.llm import pii, queries
from claque.llm.feistel import Feistel
from claque.llm.pii_formats import FORMATS, compute_luhn_check_digit
from tests.llm.corpus import documents, generate_text, read_columns

KEY = bytes(range(32))
PII_SAMPLES = [
    ("card", "4111111111111111"),
    ("card", "5500-0000-0000-0004"),
    ("card", "3782 822463 10005"),
    ("card", "3056 9309 0259 04"),
    ("card", "6205 5000 0000 0000 004"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("iban", "GB82WEST12345698765432"),
    ("ssn", "123-45-6789"),
    ("phone", "+1 (274) 555-0129"),
    ("phone", "274.555.0129"),
    ("phone", "+1 (174) 555-0129"),
    ("phone", "+44 20 7946 0958"),
    ("ip", "192.0.2.17"),
    ("email", "Jo.Doe+7@mail4.example.com"),
    ("date", "2024-02-29"),
    ("date", "31.12.1999"),
    ("date", "07/04/1976"),
    ("date", "25/03/1984"),
    ("date", "25-03-1984"),
    ("date", "03-25-1984"),
    ("date", "1984/03/25"),
]


def found(text: str, key: bytes = KEY, inverse: bool = False) -> list[pii.Replacement]:
    return list(pii.find_replacements(text, Feistel(key, inverse), FORMATS))


def image(value: str) -> str:
    return found(value)[0].pseudonym


@given(st.integers(1, 150))
def test_feistel_is_invertible_for_any_domain_size(size):
    permuted = [Feistel(KEY).number(value, size, "t") for value in range(size)]
    assert [Feistel(KEY, True).number(value, size, "t") for value in permuted] == list(
        range(size)
    )


@pytest.mark.parametrize(("kind", "value"), PII_SAMPLES)
def test_pseudonym_is_valid_and_preserves_format(kind, value):
    def to_format_mask(text):
        return re.sub(r"\d", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))

    [(start, stop, detected_kind, pseudonym)] = found(f"see {value}, please")
    assert (start, stop, detected_kind) == (4, 4 + len(value), kind)
    assert pseudonym != value and to_format_mask(pseudonym) == to_format_mask(value)
    assert found(pseudonym, inverse=True) == [(0, len(value), kind, value)]
    assert found(value, key=bytes(32))[0].pseudonym != pseudonym


def test_pseudonyms_are_consistent_across_formats():
    assert image("4111 1111 1111 1111").replace(" ", "") == image("4111111111111111")
    phones = ["+1 (274) 555-0129", "274-555-0129", "+12745550129"]
    assert len({re.sub(r"\D", "", image(phone))[-10:] for phone in phones}) == 1
    assert image("JO@EXAMPLE.COM").lower() == image("jo@example.com")
    expected = date.fromisoformat(image("1984-03-05"))
    assert image("05.03.1984") == f"{expected:%d.%m.%Y}"
    assert image("March 5, 1984") == f"{expected:%B} {expected.day}, {expected.year}"
    assert image("1984-03-05T10:00:00") == expected.isoformat()


@given(st.dates(date(1900, 1, 1), date(2099, 12, 31)))
def test_dates_round_trip_in_any_field_order(input_date):
    for date_format in ("%d/%m/%Y", "%m/%d/%Y", "%d-%m-%Y", "%Y/%m/%d"):
        formatted = input_date.strftime(date_format)
        assert found(image(formatted), inverse=True)[0].pseudonym == formatted
    if input_date.day > 12:
        assert (
            image(f"{input_date:%d/%m/%Y}")
            == f"{date.fromisoformat(image(str(input_date))):%d/%m/%Y}"
        )


@pytest.mark.parametrize(
    "written", ["25. März 1984", "25 mars 1984", "25 de marzo de 1984"]
)
def test_localized_dates_match_iso_pseudonym_and_round_trip(written):
    expected = date.fromisoformat(image("1984-03-25"))
    pseudonym = image(written)
    assert re.findall(r"\d+", pseudonym) == [str(expected.day), str(expected.year)]
    assert found(pseudonym, inverse=True) == [(0, len(pseudonym), "date", written)]


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112",
        "DE88 3704 0044 0532 0130 00",
        "666-45-6789",
        "300.1.2.3 and version 1.2.3.4.5",
        "2023-02-29",
        "rows[1::2] at 2024:12:30:45 or 2001::db8::1",
        "31/04/1984, 13/13/1984, 25/03-1984 or 30 février 1984",
        "example.com/2024/03/05/news",
        "id a4111111111111111 costs 1999 under License 2.0 @home",
    ],
)
def test_invalid_values_are_not_replaced(text):
    assert found(text) == []


@pytest.mark.parametrize("name", ["Иван.Петров", "山田太郎", "Éöüñç", "Γιώργος"])
def test_non_ascii_emails_are_pseudonymized(name):
    address = f"{name}@example.com"
    pseudonym = image(address)
    assert pseudonym.index("@") == len(name) and not pseudonym.startswith(name)
    assert [char.isupper() for char in pseudonym] == [
        char.isupper() for char in address
    ]
    assert found(pseudonym, inverse=True) == [(0, len(address), "email", address)]


@pytest.mark.parametrize("following", ["EUR", "500 EUR", "BIC GKCCBEBB", "2024"])
@pytest.mark.parametrize("iban", ["BE68 5390 0754 7034", "ES9121000418450200051332"])
def test_iban_match_uses_country_specific_length(iban, following):
    assert found(f"{iban} {following}") == [(0, len(iban), "iban", image(iban))]


def test_card_match_excludes_trailing_security_code():
    card = "4111 1111 1111 1111"
    assert {image(f"{card} {code}") for code in range(100, 120)} == {image(card)}


@given(st.integers(6 * 10**17, 7 * 10**17 - 1))
def test_grouped_19_digit_cards_round_trip(payload):
    card = " ".join(
        re.findall(r"\d{1,4}", f"{payload}{compute_luhn_check_digit(str(payload))}")
    )
    pseudonym = image(card)
    assert (
        found(pseudonym + card[len(pseudonym) :], inverse=True)[0].pseudonym
        == card[: len(pseudonym)]
    )


def test_both_ip_range_endpoints_are_pseudonymized():
    endpoints = ["192.0.2.1", "192.0.2.99"]
    assert [match.pseudonym for match in found("-".join(endpoints))] == list(
        map(image, endpoints)
    )


@pytest.mark.parametrize(
    "address", ["2001:db8:85a3::8a2e:370:7334", "fe80::1ff:fe23:4567:890a"]
)
def test_ipv6_pseudonyms_are_consistent_across_notations(address):
    pseudonym = image(address)
    assert pseudonym != address and re.sub(r"\w", "0", pseudonym) == re.sub(
        r"\w", "0", address
    )
    assert (
        image(IPv6Address(address).exploded.upper())
        == IPv6Address(pseudonym).exploded.upper()
    )
    assert found(f"[{pseudonym}]:80", inverse=True) == [
        (1, 1 + len(pseudonym), "ip", address)
    ]


def test_abbreviated_months_and_ordinals_match_iso_pseudonym():
    expected = date.fromisoformat(image("1984-03-22"))
    assert image("Mar 22, 1984") == f"{expected:%b} {expected.day}, {expected.year}"
    assert image("22-Mar-1984") == f"{expected:%d-%b-%Y}"
    pseudonym = image("March 22nd, 1984")
    assert re.fullmatch(
        rf"{expected:%B} {expected.day}(st|nd|rd|th), {expected.year}", pseudonym
    )
    assert found(pseudonym, inverse=True)[0].pseudonym == "March 22nd, 1984"


def test_adjacent_values_are_all_detected():
    assert [match.kind for match in found("; ".join(v for _, v in PII_SAMPLES))] == [
        k for k, _ in PII_SAMPLES
    ]
    assert [match.kind for match in found("+1 (269) 555-3296 4111111111111111")] == [
        "phone",
        "card",
    ]


def test_edge_case_rows_round_trip(spark):
    long_text = f"{generate_text(1, 60_000)} 192.0.2.17 {'7' * 50_000} {'@' * 5_000} é jo@example.com"
    rows = [
        (1, None),
        (2, ""),
        (None, "é 192.0.2.17", None, None),
        (4, long_text),
        (4, long_text),
        (5, "hi"),
    ]
    docs_df = documents(spark, rows, "pii", "a.b")
    pseudonymized_df = pii.pseudonymize(docs_df, KEY)
    by_id = {row.doc_id: row for row in pseudonymized_df.collect()}
    assert [(by_id[doc_id].text, by_id[doc_id].pii) for doc_id in (1, 2, 5)] == [
        (None, []),
        ("", []),
        ("hi", []),
    ]
    assert by_id[None].text == f"é {image('192.0.2.17')}" and by_id[5]["a.b"] == "a.b"
    spans = [by_id[4].text[start:stop] for _, start, stop in by_id[4].pii]
    assert spans == [image("192.0.2.17"), image("jo@example.com")]
    restored = [row.text for row in pii.restore(pseudonymized_df, KEY).collect()]
    assert sorted(restored, key=str) == sorted((row[1] for row in rows), key=str)


def test_sample_pii_is_replaced_and_clean_documents_are_unchanged(spark, sample_dir):
    texts = dict(read_columns(sample_dir, "documents", "doc_id", "text"))
    pii_pattern = r"\S+@\S+|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+\b"
    for row in queries.pseudonymized_documents(spark, sample_dir).collect():
        assert not any(
            value in row.text for value in re.findall(pii_pattern, texts[row.doc_id])
        )
        assert (row.text == texts[row.doc_id]) == (row.n_replaced == 0)
