"""Write pages to WARC 1.1 archives (ISO 28500) and read them back by URL.

Each record is a separate gzip member, so it can be read by byte range. A payload shared by several
pages is stored once; the other pages get *revisit* records that refer to it. File names are unique
to each task attempt, and a file only becomes part of the archive once the index lists it.
"""

import gzip
import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claque.llm.capture_index import CaptureIndex, build_url_key
from claque.llm.tasks import RangeReader, create_file, iter_rows
from claque.operators.columns import alias_columns
from claque.operators.skew import join_lookup
from claque.plans.sizing import shuffle_partitions
from claque.plans.tasks import Columns, map_partitions
from claque.plans.workspace import save, scratch_scope
from claque.sources import files

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID = "Page-ID"
_REFERS_TO_PAGE_ID = "Refers-To-Page-ID"
_BLANK_LINE = b"\r\n\r\n"
_LOCATION_TYPE = "struct<file: string, offset: long, length: long>"
_INDEX_ENTRY_SCHEMA = (
    f"url string, size long, record {_LOCATION_TYPE}, response {_LOCATION_TYPE}"
)
_BYTES_PER_BATCH = 1 << 23


@dataclass(frozen=True)
class Record:
    """A WARC record containing an HTTP response, or only its headers for a revisit."""

    headers: dict[str, str]
    block: bytes

    @classmethod
    def parse(cls, member: bytes) -> "Record":
        """Parse one gzip member; raise ``ValueError`` if it is not a complete record."""
        head, _, rest = gzip.decompress(member).partition(_BLANK_LINE)
        version, *lines = head.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        length = int(headers.pop("Content-Length", -1))
        if not version.startswith("WARC/") or rest[length:] != _BLANK_LINE:
            raise ValueError("Not a whole WARC record")
        return cls(headers, rest[:length])

    @property
    def payload(self) -> bytes:
        """The HTTP response body."""
        return self.block.partition(_BLANK_LINE)[2]

    def member(self, level: int) -> bytes:
        """Serialize the record as a single gzip member."""
        headers = self.headers | {"Content-Length": len(self.block)}
        head = "\r\n".join(
            ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
        )
        return gzip.compress(
            head.encode() + _BLANK_LINE + self.block + _BLANK_LINE, level, mtime=0
        )


class Archive:
    """A directory of WARC files and their capture index, on any filesystem PyArrow supports."""

    def __init__(self, spark: SparkSession, path: str):
        self._records = files.qualify_path(spark, f"{path}/records")
        self.index = CaptureIndex(spark, f"{path}/index")

    @scratch_scope()
    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_dedup_bytes: int = 100,
        file_bytes: int = 1 << 30,
        block_entries: int = 3000,
        level: int = 3,
    ) -> None:
        """Write a new archive with one record per row of ``page_id``, ``url`` and ``html``.

        Identical payloads of at least ``min_dedup_bytes`` are deduplicated: every row with the
        smallest ID is a response and the rest are revisits. Null HTML is treated as empty, a null
        URL is indexed under the empty key, and a row with a null ID is always a response.
        """
        if self.index.exists():
            raise FileExistsError(self._records)
        payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
        payloads = pages.select(
            F.col("page_id").cast("long"),
            *alias_columns(
                url=F.make_valid_utf8("url"),
                payload=payload,
                digest=F.sha2(payload, 256),
            ),
        )
        can_dedup = F.col("page_id").isNotNull() & (
            F.length("payload") >= min_dedup_bytes
        )
        digests = save(payloads.filter(can_dedup).drop("payload")).rows
        originals = (
            digests.groupBy("digest")
            .agg(
                *alias_columns(
                    first=F.min(F.struct("page_id", "url")), last_id=F.max("page_id")
                )
            )
            .filter("first.page_id < last_id")
            .drop("last_id")
        )
        joined = join_lookup(payloads, originals, "digest", "left", counted_in=digests)
        original = F.when(F.col("page_id") != F.col("first.page_id"), F.col("first"))
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        captures = map_partitions(
            joined.select(
                "page_id", "url", "payload", "digest", original.alias("original")
            ),
            partial(_write_records, self._records, date, file_bytes, level),
            f"page_id long, url string, digest string, size long, refers_to long, record {_LOCATION_TYPE}",
        )
        self.index.write(_index_entries(save(captures).rows), block_entries)

    def read(self, urls: DataFrame) -> DataFrame:
        """Return one row for each capture whose index key matches that of any ``url``.

        The columns are ``page_id``, ``url``, ``record_type``, ``refers_to`` and the full
        ``payload``. A revisit's payload is read from the response it refers to.
        """
        return self._fetch(self.index.find_urls(urls))

    def read_domains(self, domains: DataFrame) -> DataFrame:
        """Like ``read``, but match each ``domain`` and all of its subdomains."""
        return self._fetch(self.index.find_domains(domains))

    def _fetch(self, matches: DataFrame) -> DataFrame:
        entries = matches.select(
            F.from_json("entry", _INDEX_ENTRY_SCHEMA).alias("entry")
        ).select("entry.*")
        offset_bucket = F.floor(F.col("record.offset") / _BYTES_PER_BATCH)
        # Entries are far smaller than their payloads, so AQE must not coalesce partitions by size.
        num_partitions = shuffle_partitions(matches.sparkSession)
        return map_partitions(
            entries.repartition(
                num_partitions, "record.file", offset_bucket
            ).sortWithinPartitions("record"),
            partial(_read_records, self._records),
            "page_id long, url string, record_type string, refers_to long, payload binary",
        )


def _index_entries(captures: DataFrame) -> DataFrame:
    """Build the index entries. A revisit's entry also includes the location of its response."""
    responses = captures.filter("refers_to IS NULL").groupBy("digest", "page_id")
    locations = responses.agg(F.min("record")).toDF("digest", "refers_to", "response")
    revisits = join_lookup(
        captures.filter("refers_to IS NOT NULL"), locations, ["digest", "refers_to"]
    )
    resolved = revisits.unionByName(
        captures.filter("refers_to IS NULL"), allowMissingColumns=True
    )
    entry = F.to_json(
        F.struct("page_id", "url", "digest", "size", "record", "response")
    )
    return resolved.select(*alias_columns(key=build_url_key(F.col("url")), entry=entry))


def _write_records(
    folder: str,
    date: str,
    file_bytes: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    def write_captures() -> Iterator[tuple]:
        with ExitStack() as stack:
            offset = file_bytes
            for page_id, url, payload, digest, original in iter_rows(batches):
                if offset >= file_bytes:
                    stack.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    file = stack.enter_context(create_file(folder, name))
                record = _record(date, page_id, url, payload, digest, original)
                length = file.write(record.member(level))
                refers_to = original and original["page_id"]
                yield page_id, url, digest, len(payload), refers_to, (
                    name,
                    offset,
                    length,
                )
                offset += length

    return (list(zip(*chunk)) for chunk in batched(write_captures(), 4096))


def _record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: dict | None,
) -> Record:
    def build_target_uri(url: str | None) -> str:
        return quote(url or "about:blank", safe="%/:?#[]@!$&'()*+,;=")

    def build_record_id(page_id: int | None, url: str | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {page_id} {url} {digest}').urn}>"

    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": build_record_id(page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": build_target_uri(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers[_PAGE_ID] = str(page_id)
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(**original),
            "WARC-Refers-To-Target-URI": build_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            _REFERS_TO_PAGE_ID: str(original["page_id"]),
        }
    http_headers = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_headers += f"Content-Length: {len(payload)}"
    return Record(
        headers, http_headers.encode() + _BLANK_LINE + (b"" if original else payload)
    )


def _read_records(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def get_int_header(record: Record, header: str) -> int | None:
        return int(record.headers[header]) if header in record.headers else None

    with RangeReader(folder) as record_reader, RangeReader(folder) as response_reader:
        pages, buffered_bytes = [], 0
        for url, size, record_loc, response_loc in iter_rows(batches):
            record = Record.parse(record_reader.read(**record_loc))
            response = (
                Record.parse(response_reader.read(**response_loc))
                if response_loc
                else record
            )
            kind, refers_to = record.headers["WARC-Type"], get_int_header(
                record, _REFERS_TO_PAGE_ID
            )
            pages.append(
                (
                    get_int_header(record, _PAGE_ID),
                    url,
                    kind,
                    refers_to,
                    response.payload,
                )
            )
            buffered_bytes += size + record_loc["length"]
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield list(zip(*pages))
                pages, buffered_bytes = [], 0
        if pages:
            yield list(zip(*pages))
