"""Detection patterns, validation and format-preserving encryption for each PII format.

A rewrite function returns None for an invalid match. Otherwise it returns a valid value of the same
kind in the same layout. The new value depends on the key and the original value, not on the layout.
"""

import re
import unicodedata
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import cache, partial
from ipaddress import AddressValueError, IPv6Address
from itertools import islice
from string import digits
from typing import NamedTuple

from claque.llm.feistel import Feistel

_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
# Month names in each supported language.
_ENGLISH_MONTHS = "January February March April May June July August September October November December"
_GERMAN_MONTHS = (
    "Januar Februar März April Mai Juni Juli August September Oktober November Dezember"
)
_FRENCH_MONTHS = "janvier février mars avril mai juin juillet août septembre octobre novembre décembre"
_SPANISH_MONTHS = "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre"
# Country calling codes of one or two digits (ITU-T E.164); all others have three.
_COUNTRY_CODE = re.compile(
    r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
)
# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_STANDARD_CARD_LENGTH = 16
_HEX_DIGITS = "0123456789abcdef"
_ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}


class PiiFormat(NamedTuple):
    """The pattern and rewrite function for one format of a PII ``kind``."""

    kind: str
    pattern: re.Pattern
    rewrite: Callable[[Feistel, re.Match], str | None]


def compute_luhn_check_digit(payload: str) -> str:
    """Return the Luhn check digit to append to ``payload``."""
    products = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload)))
    return str(-sum(sum(divmod(product, 10)) for product in products) % 10)


def compute_iban_check_digits(country: str, account: str) -> str:
    """Return the two IBAN check digits (ISO 13616)."""
    number = int("".join(str(int(symbol, 36)) for symbol in f"{account}{country}00"))
    return f"{98 - number % 97:02d}"


def _rewrite_email(cipher: Feistel, match: re.Match) -> str:
    """Pseudonymize an email address, preserving character classes, case and top-level domain."""
    body, _, tld = match[0].rpartition(".")
    encrypted = _permute_within_char_classes(
        cipher, "".join(symbol.lower()[0] for symbol in body), "email"
    )
    cased = (new.upper() if old.isupper() else new for old, new in zip(body, encrypted))
    return f"{''.join(cased)}.{tld}"


def _rewrite_iban(cipher: Feistel, match: re.Match) -> str | None:
    iban = _strip_separators(match[0])
    country = iban[:2]
    check_digits = iban[2:4]
    account = iban[4:]
    if not 15 <= len(iban) <= 34 or check_digits != compute_iban_check_digits(
        country, account
    ):
        return None
    account = _permute_within_char_classes(cipher, account, f"iban {country}")
    return _apply_layout(
        country + compute_iban_check_digits(country, account) + account, match[0]
    )


def _rewrite_card_number(cipher: Feistel, match: re.Match) -> str | None:
    """Pseudonymize a card number, preserving the first digit, which identifies the network.

    For numbers over 16 digits, the pseudonym's 16-digit prefix is Luhn-valid if and only if the
    original's is.
    """
    number = _strip_separators(match[0])
    network, account = number[0], number[1:-1]
    if not _is_luhn_valid(number):
        return None

    def preserves_prefix_validity(candidate: str) -> bool:
        prefixes = (
            (network + value)[:_STANDARD_CARD_LENGTH] for value in (account, candidate)
        )
        return (
            len(number) <= _STANDARD_CARD_LENGTH
            or len(set(map(_is_luhn_valid, prefixes))) == 1
        )

    payload = network + _permute_within_char_classes(
        cipher, account, f"card {network}", preserves_prefix_validity
    )
    return _apply_layout(payload + compute_luhn_check_digit(payload), match[0])


def _rewrite_ssn(cipher: Feistel, match: re.Match) -> str | None:
    def is_valid_ssn(number: str) -> bool:
        area = int(number[:3])
        group = int(number[3:5])
        serial = int(number[5:])
        return 0 < area < 900 and area != 666 and group > 0 and serial > 0

    ssn = _strip_separators(match[0])
    if not is_valid_ssn(ssn):
        return None
    return _apply_layout(
        cipher.symbols(ssn, [digits] * 9, "ssn", is_valid_ssn), match[0]
    )


def _rewrite_nanp_phone(cipher: Feistel, match: re.Match) -> str | None:
    """Pseudonymize a North American phone number; area code and exchange must start with 2-9."""
    number = _strip_separators(match[0])
    prefix, national = number[:-10], number[-10:]
    if not _is_nanp_number(national):
        return None
    encrypted = cipher.symbols(national, [digits] * 10, "phone 1", _is_nanp_number)
    return _apply_layout(prefix + encrypted, match[0])


def _rewrite_international_phone(cipher: Feistel, match: re.Match) -> str | None:
    """Pseudonymize an international phone number, preserving the country code."""
    number = _strip_separators(match[0])
    if not 8 <= len(number) <= 15:
        return None
    country = _COUNTRY_CODE.match(number)[0]
    national = number.removeprefix(country)
    encrypted = cipher.symbols(
        national,
        [digits] * len(national),
        f"phone {country}",
        lambda candidate: _is_nanp_number(candidate) == _is_nanp_number(national)
        or country != "1",
    )
    return _apply_layout(country + encrypted, match[0])


def _rewrite_ipv4_address(cipher: Feistel, match: re.Match) -> str | None:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    octets = match[0].split(".")
    if any(int(octet) > 255 or octet != str(int(octet)) for octet in octets):
        return None
    alphabets = [
        "".join(chr(n) for n in range(256) if len(str(n)) == len(octet))
        for octet in octets
    ]
    plaintext = "".join(chr(int(octet)) for octet in octets)
    encrypted = cipher.symbols(
        plaintext, alphabets, f"ip {[len(octet) for octet in octets]}"
    )
    return ".".join(str(ord(symbol)) for symbol in encrypted)


def _rewrite_ipv6_address(cipher: Feistel, match: re.Match) -> str | None:
    """Pseudonymize an IPv6 address, preserving the first group.

    The other groups keep their leading zeros, so ``::`` compression remains valid.
    """
    try:
        expanded = IPv6Address(match[0]).exploded
    except AddressValueError:
        return None
    groups = [group.lstrip("0") for group in expanded.split(":")[1:]]
    alphabets = [_HEX_DIGITS[i == 0 :] for group in groups for i in range(len(group))]
    encrypted = cipher.symbols(
        "".join(groups), alphabets, f"ip {expanded[:4]} {list(map(len, groups))}"
    )
    remaining = iter(encrypted.upper() if match[0].isupper() else encrypted)
    return re.sub(
        r"(:0*+)(\w+)",
        lambda group: group[1] + "".join(islice(remaining, len(group[2]))),
        match[0],
    )


def _rewrite_date(
    cipher: Feistel, match: re.Match, months: Sequence[str] = ()
) -> str | None:
    """Pseudonymize a date within 1900-2099, inferring zero-padding from the original text.

    The new day of the month exceeds 12 if and only if the original does, so both dates are parsed
    with the same day/month order.
    """
    month = months.index(match["month"]) + 1 if months else int(match["month"])
    try:
        original_date = date(int(match["year"]), month, int(match["day"]))
    except ValueError:
        return None

    def preserves_field_order(days: int) -> bool:
        return ((_FIRST_DAY + timedelta(days)).day > 12) == (original_date.day > 12)

    domain_size = (_LAST_DAY - _FIRST_DAY).days + 1
    days = cipher.number(
        (original_date - _FIRST_DAY).days, domain_size, "date", preserves_field_order
    )
    new_date = _FIRST_DAY + timedelta(days)
    min_width = min(len(match["day"]), len(match["month"]))
    width = 1 + match["day"].startswith("0") if months else min_width
    parts = {
        "year": str(new_date.year),
        "month": months[new_date.month - 1] if months else f"{new_date.month:0{width}}",
        "day": f"{new_date.day:0{width}}",
    }
    if match.groupdict().get("ordinal"):
        parts["ordinal"] = _ORDINAL_SUFFIXES.get(new_date.day, "th")
    text, read_pos = "", match.start()
    for name in sorted(parts, key=match.start):
        text += match.string[read_pos : match.start(name)] + parts[name]
        read_pos = match.end(name)
    return text


def _is_luhn_valid(number: str) -> bool:
    return number[-1] == compute_luhn_check_digit(number[:-1])


def _is_nanp_number(national: str) -> bool:
    return national[0] >= "2" and national[3] >= "2"


def _permute_within_char_classes(
    cipher: Feistel,
    text: str,
    tweak: str,
    is_allowed: Callable[[str], bool] = lambda _: True,
) -> str:
    """Encrypt digits and letters within their character classes, leaving the rest unchanged."""
    alphabets = [_char_class(symbol) for symbol in text]
    class_signature = "".join(alphabet[0] for alphabet in alphabets)
    return cipher.symbols(text, alphabets, f"{tweak} {class_signature}", is_allowed)


@cache
def _char_class(symbol: str) -> str:
    """Return the digits or same-case letters in the symbol's block of 128 code points."""

    def class_key(char: str) -> tuple[str, bool]:
        return (
            unicodedata.category(char),
            char.swapcase() != char == char.swapcase().swapcase(),
        )

    if not symbol.isalnum():
        return symbol
    block = (chr(ord(symbol) & ~0x7F | offset) for offset in range(128))
    return "".join(char for char in block if class_key(char) == class_key(symbol))


def _strip_separators(text: str) -> str:
    return re.sub(r"\W", "", text)


def _apply_layout(symbols: str, layout: str) -> str:
    remaining = iter(symbols)
    return re.sub(r"\w", lambda _: next(remaining), layout)


def _compile_with_boundaries(pattern: str) -> re.Pattern:
    """Compile a pattern so it cannot match inside a longer word or a dotted or dashed number."""
    return re.compile(rf"(?<!\w)(?<!\d[.-])(?:{pattern})(?!\w|[.-]\d)", re.ASCII)


_YEAR = r"(?P<year>(?:19|20)\d\d)"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_AREA_CODE = r"(?:\(\d{3}\) ?|\d{3}[ .-])"
_MARK, _SAME_MARK = "(?P<mark>[/-])", "(?P=mark)"
_ORDINAL = "(?P<ordinal>st|nd|rd|th)?"
_ENGLISH_MONTH_ABBREVIATIONS = " ".join(name[:3] for name in _ENGLISH_MONTHS.split())
# The country-specific length is the only way to separate an IBAN from a trailing currency or amount.
_IBAN_OF_KNOWN_LENGTH = r"(?=[A-Z]{2}\d\d)(?:%s)" % "|".join(
    rf"(?:{countries.replace(' ', '|')})(?: ?[A-Z\d]){{{length - 2}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)


def _month_name_date_format(layout: str, months: str) -> PiiFormat:
    """Build a date format from a layout and twelve space-separated month names."""
    names = months.split()
    month = f"(?P<month>{'|'.join(names)})"
    pattern = layout.format(day=_DAY, th=_ORDINAL, month=month, year=_YEAR)
    return PiiFormat(
        "date", _compile_with_boundaries(pattern), partial(_rewrite_date, months=names)
    )


# In order of precedence: later formats skip text that an earlier format has replaced.
FORMATS = (
    PiiFormat(
        "email",
        re.compile(r"(?<!\w)\w[\w.%+'-]{0,63}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24}"),
        _rewrite_email,
    ),
    PiiFormat("iban", _compile_with_boundaries(_IBAN_OF_KNOWN_LENGTH), _rewrite_iban),
    PiiFormat(
        "iban",
        _compile_with_boundaries(
            r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?"
        ),
        _rewrite_iban,
    ),
    PiiFormat(
        "phone",
        _compile_with_boundaries(rf"(?:\+?1[ .-]?)?{_AREA_CODE}\d{{3}}[ .-]\d{{4}}"),
        _rewrite_nanp_phone,
    ),
    PiiFormat(
        "card", _compile_with_boundaries(r"[2-6]\d{12,18}"), _rewrite_card_number
    ),
    PiiFormat(
        "card",
        _compile_with_boundaries(
            r"[2-6]\d{3}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})"
        ),
        _rewrite_card_number,
    ),
    PiiFormat(
        "card",
        _compile_with_boundaries(r"[2-6]\d{3}([ -])(?:\d{4}\1){2,3}\d{1,3}"),
        _rewrite_card_number,
    ),
    PiiFormat("ssn", _compile_with_boundaries(r"\d{3}-\d\d-\d{4}"), _rewrite_ssn),
    PiiFormat(
        "ip",
        re.compile(r"(?a)\b(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)"),
        _rewrite_ipv4_address,
    ),
    PiiFormat(
        "ip",
        _compile_with_boundaries(
            r"(?i:(?:[23][\da-f]{3}|fe80)(?:::?[\da-f]{1,4}){2,7}+(?:::)?)"
        ),
        _rewrite_ipv6_address,
    ),
    PiiFormat(
        "date",
        re.compile(rf"(?a)(?<![\w-]){_YEAR}-{_MONTH}-{_DAY}(?![^\WT]|-\d)"),
        _rewrite_date,
    ),
    PiiFormat(
        "date", _compile_with_boundaries(rf"{_DAY}\.{_MONTH}\.{_YEAR}"), _rewrite_date
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(f"(?<!/){_YEAR}/{_MONTH}/{_DAY}(?!/)"),
        _rewrite_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(f"{_MONTH}{_MARK}{_DAY}{_SAME_MARK}{_YEAR}"),
        _rewrite_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(f"{_DAY}{_MARK}{_MONTH}{_SAME_MARK}{_YEAR}"),
        _rewrite_date,
    ),
    _month_name_date_format("{day}{th} {month} {year}", _ENGLISH_MONTHS),
    _month_name_date_format("{month} {day}{th}, {year}", _ENGLISH_MONTHS),
    _month_name_date_format(
        "{day}{th}[ -]{month}[ -]{year}", _ENGLISH_MONTH_ABBREVIATIONS
    ),
    _month_name_date_format(
        r"{month}\.? {day}{th}, {year}", _ENGLISH_MONTH_ABBREVIATIONS
    ),
    _month_name_date_format(r"{day}\. {month} {year}", _GERMAN_MONTHS),
    _month_name_date_format("{day} {month} {year}", _FRENCH_MONTHS),
    _month_name_date_format("{day} de {month} de {year}", _SPANISH_MONTHS),
    PiiFormat(
        "phone",
        _compile_with_boundaries(r"\+[1-9](?:(?:[ .-]| ?\(|\) ?)?\d){7,14}"),
        _rewrite_international_phone,
    ),
)
