"""A two-level index that maps URLs to their capture locations.

Entries are sorted by a key that starts with the reversed host, so a domain's pages are contiguous,
and are stored as lines in gzip blocks. Each shard has a sparse index holding the first key of each
block. A lookup binary-searches the sparse index, fetches only the candidate blocks with byte-range
reads, and binary-searches within them. A manifest of shard key ranges routes each lookup to the
tasks that read its shards. The manifest is written last and commits the index.
"""

import gzip
import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claque.llm.tasks import RangeReader, create_file, iter_rows, with_computed_columns
from claque.operators.columns import alias_columns
from claque.plans.sizing import shuffle_partitions
from claque.plans.tasks import Columns, map_partitions
from claque.sources import files

# Captures the host (without userinfo or port) and everything after it up to the fragment.
_URL_PATTERN = r"(?s)://(?:[^/?#@]*@)?([^/?#]*?)((?::\d+)?(?:[/?][^#]*)?)(?:#|\z)"
_SHARD_SCHEMA = "shard string, first_key string, last_key string"


def build_url_key(url: Column) -> Column:
    """Build a sort key like ``com,example,www)/path?query``; empty if null or missing ``://``."""
    host, rest = (F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2))
    key = F.regexp_replace(
        F.concat(_reverse_host(host), F.lit(")"), rest), r"[\x00-\x20]", "+"
    )
    return F.when(url.contains("://"), key).otherwise("")


class CaptureIndex:
    """A capture index stored in a directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._blocks = files.qualify_path(spark, f"{path}/blocks")
        self._shards = f"{path}/shards"

    def exists(self) -> bool:
        """Return whether an index has been committed at this path."""
        return files.exists(self._spark, self._shards)

    def write(self, entries: DataFrame, block_entries: int) -> None:
        """Index rows of ``key`` and single-line ``entry``. A key may span blocks and shards."""
        sorted_entries = entries.select("key", "entry").orderBy("key", "entry")
        write_shard = partial(_write_shard, self._blocks, block_entries)
        with files.OwnFolder(self._spark, self._path, "_pending") as staging:
            map_partitions(sorted_entries, write_shard, _SHARD_SCHEMA).write.parquet(
                staging.path
            )
            files.move(self._spark, staging.path, self._shards)

    def find_urls(self, urls: DataFrame) -> DataFrame:
        """Return the ``key`` and ``entry`` of every capture whose key matches an input ``url``."""
        key = build_url_key(F.col("url"))
        return self.find(
            urls.select(*alias_columns(low=key, high=F.concat(key, F.lit(" "))))
        )

    def find_domains(self, domains: DataFrame) -> DataFrame:
        """Return the ``key`` and ``entry`` of captures for each ``domain`` and its subdomains."""
        # A host's own keys continue with ")", its subdomains' with ",", and "-" sorts after both.
        low, high = (
            F.concat(_reverse_host(F.col("domain")), F.lit(suffix)) for suffix in ")-"
        )
        return self.find(domains.select(*alias_columns(low=low, high=high)))

    def find(self, ranges: DataFrame) -> DataFrame:
        """Return the entries with keys in ``[low, high)`` for each distinct range."""
        files.require_paths(self._spark, self._shards)
        manifest = self._spark.read.schema(_SHARD_SCHEMA).parquet(self._shards)
        shards = sorted(map(tuple, manifest.collect()), key=itemgetter(1, 2))
        routed = with_computed_columns(
            ranges.select("low", "high").dropna().distinct(),
            partial(
                _find_overlapping_shards,
                *([shard[field] for shard in shards] for field in range(3)),
            ),
            "shards array<string>",
            F.col("low"),
            F.col("high"),
        )
        lookups = routed.select(F.explode("shards").alias("shard"), "low", "high")
        # Range partitioning spreads a hot shard across tasks. A single lookup can also scan entire
        # shards, so Spark must not coalesce partitions based on their size.
        partitioned = lookups.repartitionByRange(
            shuffle_partitions(self._spark), "shard", "low"
        )
        sorted_lookups = partitioned.sortWithinPartitions("shard", "low")
        return map_partitions(
            sorted_lookups,
            partial(_search_shards, self._blocks),
            "key string, entry string",
        )


def _reverse_host(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(F.lower(host), r"\.")), ",")


def _write_shard(
    folder: str, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    blocks = batched(iter_rows(batches), size)
    if (first_block := next(blocks, None)) is None:
        return
    shard = uuid.uuid4().hex
    first_keys = []
    offsets = [0]
    with create_file(folder, f"{shard}.cdx.gz") as file:
        for block in chain([first_block], blocks):
            lines = "".join(f"{key} {entry}\n" for key, entry in block)
            first_keys.append(block[0][0])
            offsets.append(
                offsets[-1] + file.write(gzip.compress(lines.encode(), 3, mtime=0))
            )
    with create_file(folder, f"{shard}.directory.json") as file:
        file.write(json.dumps({"first_keys": first_keys, "offsets": offsets}).encode())
    yield [shard], [first_keys[0]], [block[-1][0]]


def _find_overlapping_shards(
    shards: Sequence[str],
    firsts: Sequence[str],
    lasts: Sequence[str],
    *bounds: pa.Array,
) -> Columns:
    ranges = zip(*(bound.to_pylist() for bound in bounds))
    return [
        [
            shards[bisect_left(lasts, low) : bisect_left(firsts, high)]
            for low, high in ranges
        ]
    ]


def _search_shards(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    with RangeReader(folder) as reader:
        for name, lookups in groupby(iter_rows(batches), itemgetter(0)):
            shard = Shard(reader, name)
            matches = chain.from_iterable(
                shard.entries(low, high) for _, low, high in lookups
            )
            yield from (list(zip(*chunk)) for chunk in batched(matches, 4096))


class Shard:
    """Reader for the blocks and sparse index written by one task."""

    def __init__(self, reader: RangeReader, name: str):
        sparse_index = json.loads(reader.read(f"{name}.directory.json"))
        self._first_keys = sparse_index["first_keys"]
        self._offsets = sparse_index["offsets"]
        self._reader = reader
        self._file = f"{name}.cdx.gz"
        self._block = lru_cache(4)(self._read_block)

    def entries(self, low: str, high: str) -> Iterator[list[str]]:
        """Yield the (key, entry) pairs with keys in ``[low, high)``."""
        start_index = max(bisect_left(self._first_keys, low) - 1, 0)
        for block_index in range(start_index, bisect_left(self._first_keys, high)):
            block = self._block(block_index)
            yield from block[bisect_left(block, [low]) : bisect_left(block, [high])]

    def _read_block(self, block_index: int) -> list[list[str]]:
        start, stop = self._offsets[block_index : block_index + 2]
        lines = gzip.decompress(
            self._reader.read(self._file, start, stop - start)
        ).decode()
        return [line.split(" ", 1) for line in lines.split("\n")[:-1]]
