"""Replace PII in text with format-preserving pseudonyms.

Pseudonyms come from a keyed permutation, so they are consistent across documents and runs and
distinct values never collide. No lookup table or shuffle is needed.
"""

import re
from collections.abc import Collection, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claque.llm.feistel import Feistel
from claque.llm.pii_formats import FORMATS, PiiFormat
from claque.llm.tasks import with_computed_columns
from claque.plans.tasks import Columns

KINDS = frozenset(fmt.kind for fmt in FORMATS)

# Every PII match contains a digit or "@" and extends at most _CONTEXT_CHARS from one.
_CANDIDATE_PATTERN = re.compile(r"[0-9@]+")
_CONTEXT_CHARS = 600


class Replacement(NamedTuple):
    """A character span in a text and the pseudonym that replaces it."""

    start: int
    stop: int
    kind: str
    pseudonym: str


def pseudonymize(
    docs: DataFrame, key: bytes, kinds: Collection[str] = KINDS
) -> DataFrame:
    """Pseudonymize valid email and IP addresses, phone and card numbers, IBANs, SSNs and dates.

    Replaces ``text`` and adds ``pii``: the kind and character span [start, stop) of each pseudonym
    in the new text. Values that fail a checksum or range check are left unchanged. Rows are
    independent, so duplicates get the same result; null text stays null, with no spans.
    Dates like 03/05/1984 are parsed month first, falling back to day first if that is invalid.
    """
    return _rewrite_docs(docs, Feistel(key), kinds)


def restore(docs: DataFrame, key: bytes, kinds: Collection[str] = KINDS) -> DataFrame:
    """Restore the original values replaced by ``pseudonymize``.

    Only formatting that a pseudonym does not always preserve may differ: leading zeros and month
    abbreviations in dates, and the case of IPv6 addresses.
    """
    return _rewrite_docs(docs, Feistel(key, inverse=True), kinds)


def find_replacements(
    text: str, cipher: Feistel, formats: Sequence[PiiFormat]
) -> Iterator[Replacement]:
    """Yield the non-overlapping replacements for a text, from left to right."""
    for offset, segment in _find_candidate_spans(text):
        replacements = []
        covered = bytearray(len(segment))
        for kind, pattern, rewrite in formats:
            position = 0
            while match := pattern.search(segment, position):
                start, stop = match.span()
                position = start + 1
                if not any(covered[start:stop]) and (
                    pseudonym := rewrite(cipher, match)
                ):
                    replacements.append(
                        Replacement(offset + start, offset + stop, kind, pseudonym)
                    )
                    covered[start:stop], position = b"\1" * (stop - start), stop
        yield from sorted(replacements)


def _rewrite_docs(
    docs: DataFrame, cipher: Feistel, kinds: Collection[str]
) -> DataFrame:
    if unknown := set(kinds) - KINDS:
        raise ValueError(
            f"Unknown kinds of personal data: {', '.join(sorted(unknown))}"
        )
    return with_computed_columns(
        docs,
        partial(_rewrite_texts, cipher, [fmt for fmt in FORMATS if fmt.kind in kinds]),
        "text string, pii array<struct<kind: string, start: int, stop: int>>",
        F.make_valid_utf8("text"),
    )


def _rewrite_texts(
    cipher: Feistel, formats: Sequence[PiiFormat], texts: pa.Array
) -> Columns:
    rewritten, spans_per_text = [], []
    for text in texts.to_pylist():
        parts, spans, read_pos, write_pos = [], [], 0, 0
        for start, stop, kind, pseudonym in find_replacements(
            text or "", cipher, formats
        ):
            parts += [text[read_pos:start], pseudonym]
            write_pos += start - read_pos + len(pseudonym)
            spans.append((kind, write_pos - len(pseudonym), write_pos))
            read_pos = stop
        rewritten.append("".join([*parts, text[read_pos:]]) if parts else text)
        spans_per_text.append(spans)
    return rewritten, spans_per_text


def _find_candidate_spans(text: str) -> Iterator[tuple[int, str]]:
    """Yield (offset, substring) for each span around digits or "@"; most prose has none."""
    start = stop = 0
    for match in _CANDIDATE_PATTERN.finditer(text):
        if match.start() - _CONTEXT_CHARS > stop:
            yield start, text[start:stop]
            start = match.start() - _CONTEXT_CHARS
        stop = match.end() + _CONTEXT_CHARS
    if stop:
        yield start, text[start:stop]
