"""Small synthetic test corpora and brute-force reference helpers."""

import random
import re
from collections.abc import Callable, Sequence
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from claque.sources.dataset import create_local_df

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}
# Stopwords and syllables for two synthetic languages.
_LANGUAGES = {
    "aa": (
        "the of and to in is it as".split(),
        "th er on an re he in ed nd ha at en".split(),
    ),
    "bb": (
        "der die und zu mit für ist von".split(),
        "sch ein ung ver ge keit ü ß au ie".split(),
    ),
}


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate random sentences in a synthetic language."""
    rng, (stopwords, syllables) = random.Random(seed), _LANGUAGES[lang]

    def generate_word() -> str:
        is_stopword = rng.random() < 0.3
        return (
            rng.choice(stopwords)
            if is_stopword
            else "".join(rng.choices(syllables, k=3))
        )

    return " ".join(
        generate_word() + rng.choice(["", "", "", "", "", "", ",", "."])
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(
    spark: SparkSession, rows: Sequence[tuple], *extra_columns: str
) -> DataFrame:
    """Build a 3-partition DataFrame of (ID, text[, lang[, source]]) plus constant extra columns."""
    full_rows = [
        (*row, *("aa", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    schema = TABLE_SCHEMAS["documents"] + "".join(
        f", `{name}` string" for name in extra_columns
    )
    return create_local_df(
        spark, [(*row, *extra_columns) for row in full_rows], schema
    ).repartition(3)


def write_corpus(
    spark: SparkSession, output_dir: Path, **tables: Sequence[tuple]
) -> str:
    """Write a corpus with the given rows and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        arrow_table = create_local_df(spark, tables.get(name, []), schema).toArrow()
        pq.write_table(arrow_table, output_dir / f"{name}.parquet", row_group_size=16)
    return str(output_dir)


def read_columns(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table as row tuples, without Spark."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def brute_force_components(items: dict, are_linked: Callable) -> tuple[dict, dict]:
    """Return each key's degree and the smallest key in its connected component."""
    edges = [
        (a, b) for a, b in combinations(items, 2) if are_linked(items[a], items[b])
    ]
    degrees = dict.fromkeys(items, 0)
    component_ids = {key: key for key in items}
    for a, b in edges:
        degrees[a] += 1
        degrees[b] += 1
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return degrees, component_ids
