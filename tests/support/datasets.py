"""Small test datasets. All handles, texts, keys and malformed values are synthetic."""

import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from claque import schemas
from claque.privacy import sample_keys
from claque.sources.dataset import create_local_df, table_path
from tests.support import fernet

START = datetime(2024, 3, 4)
RUN_TIMES = [START + timedelta(days=3 * run_index - 6) for run_index in range(7)]

_EDGE_CASE_HANDLES = [
    "",
    " ",
    "null",
    "NA",
    "007",
    "7",
    "o'neil",
    "a,b",
    'q"t',
    "ann",
    "Ann",
    "ann ",
]
_HANDLES = [
    *_EDGE_CASE_HANDLES,
    "Ｚed",
    "🐝bee",
    "éa",
    *(f"user{n}" for n in range(45)),
]
_WORDS = [
    "vote",
    "VOTE",
    "now",
    "for",
    "the",
    "café",
    "it's",
    "a,b",
    '"so"',
    "back\\",
    "🔥",
    "x\ty",
]
_TWEET_ENTITIES = [
    "#Go",
    "#go",
    "#é1",
    "#a#b_",
    "#",
    "@Ann",
    "@ann!",
    "a@b",
    "https://x.example/#p",
]
_INVALID_TIMESTAMPS = [
    "3h ago",
    "2024-02-30 10:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01T10:00:00",
]


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from mappings, filling missing columns with null."""
    return create_local_df(
        spark, ([row.get(name) for name in schema.names] for row in rows), schema
    )


def make_tweets_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create a tweets DataFrame from mappings, defaulting ``fetched_at`` to ``START``."""
    return make_df(
        spark, schemas.FETCHED_TWEET, ({"fetched_at": START, **row} for row in rows)
    )


def write_rows(path: Path | str, schema: StructType, rows: list[dict]) -> None:
    """Write rows to a single Parquet file."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), path, row_group_size=100
    )


def write_dataset(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write a dataset, creating an empty table for any name missing from ``tables``."""
    for name, schema in schemas.DATASET.items():
        write_rows(table_path(str(data_dir), name), schema, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a dataset table with PyArrow, without using Spark."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all tables from low-cardinality values so that ties and boundary cases are common."""
    rng = random.Random(seed)
    tweets = _generate_tweets(rng, 900)
    rng.shuffle(tweets)
    return {
        "tweets": tweets[200:],
        "tweet_updates": tweets[:230],
        "raw_tweets": [
            _generate_raw_record(rng, n, row) for n, row in enumerate(tweets[:400])
        ],
        "encrypted_tweets": _generate_archive(rng, tweets[150:290]),
        "activity_reports": _reports(rng, RUN_TIMES, 1.0),
        "buzzer_reports": _reports(
            rng, [*RUN_TIMES[1:], START + timedelta(days=20)], 0.7
        ),
        "account_reviews": [
            {
                "review_id": review_id,
                "username": rng.choice([*_HANDLES, None, "stranger"]),
                "is_buzzer": rng.choice([True, False, False, None]),
                "reviewed_at": datetime(2024, 4, rng.randint(10, 19)),
            }
            for review_id in range(70)
        ],
        "erasure_requests": [
            {
                "request_id": request_id,
                "user_id_str": user_id,
                "requested_at": rng.choice(RUN_TIMES),
            }
            for request_id, user_id in enumerate(
                ["01", "01", "1", "02", "017", None, "nan", "none"]
            )
        ],
    }


def _maybe_replace(rng: random.Random, value: object, *replacements: object) -> object:
    return rng.choice(replacements) if rng.random() < 0.06 else value


def _generate_text(rng: random.Random) -> str:
    words = rng.choice(
        [_WORDS[:5], _WORDS[:4], rng.choices(_WORDS, k=rng.randint(1, 7))]
    )
    text = rng.choice([" ", "  ", "\n", "\r\n"]).join(
        [*words, *rng.choices(_TWEET_ENTITIES, k=2)]
    )
    return _maybe_replace(
        rng, text, "", "  ", "null", "ends\r", "long, " * 5_000 + "#End"
    )


def _generate_tweets(rng: random.Random, count: int) -> list[dict]:
    rows = []
    for tweet_id in range(count):
        user_id = (
            1
            if tweet_id % 3 == 0
            else min(rng.randrange(len(_HANDLES)) for _ in range(2))
        )
        thread_id = rng.randrange(6) if rng.random() < 0.6 else rng.randrange(40)
        seconds = rng.choice(
            [0, 0, 1, 59.5, 60, 60.000001, 300, 1800, 3600.000001, 3600, 7200]
        )
        thread_start = START + timedelta(
            days=[0, 6, 9, 22, 23][thread_id % 5], hours=thread_id % 4
        )
        created_at = thread_start + timedelta(
            hours=user_id % 5 * 2 + rng.choice([0, 0, 25]), seconds=seconds
        )
        tweet = {
            "conversation_id_str": str(thread_id),
            "created_at": created_at,
            "full_text": _generate_text(rng),
            "id_str": _maybe_replace(rng, str(tweet_id), "3.2e+18", "0042", ""),
            "lang": rng.choice(["in", "in", "IN", " in", "en", "und", ""]),
            "tweet_url": f"https://posts.example/{tweet_id}",
            "user_id_str": f"0{user_id}",
            "username": _maybe_replace(rng, _HANDLES[user_id], *_EDGE_CASE_HANDLES),
            "in_reply_to_screen_name_1": rng.choice(
                [None, "hub", *rng.choices(_HANDLES, k=2)]
            ),
            "location_1": rng.choice(["Bay", " bay ", "", "Unknown", "d'Or"]),
        }
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            row = tweet | {
                name: rng.choice([0, 0, 1, 2, -1]) for name in schemas.COUNTER_COLUMNS
            }
            row["retweet_count"] *= {0: 30, 2: 25, 20: 9, 30: 90}.get(user_id, 1)
            row = {
                name: _maybe_replace(rng, value, None) for name, value in row.items()
            }
            fetch_delay = rng.choice(
                [-0.5, 0, 300, 300.9, 301, 3600, 3600.000001, 3601, 400_000]
            )
            row["fetched_at"] = created_at + timedelta(seconds=fetch_delay)
            rows += [row] * _maybe_replace(rng, 1, 2)
    return rows


def _format_timestamp(rng: random.Random, timestamp: datetime | None) -> str | None:
    formats = [
        "%a %b %d %H:%M:%S +0700 %Y",
        "%Y-%m-%d %H:%M:%S",
        "%Y-%m-%d %H:%M:%S.%f-05:00",
    ]
    return timestamp and timestamp.strftime(rng.choice(formats))


def _generate_raw_record(rng: random.Random, record_id: int, tweet: dict) -> dict:
    column_layouts = [
        schemas.TWEET.names,
        [name.upper() for name in ["image_url", *reversed(schemas.TWEET.names)]],
        ["username", "retweet_count", "Username", "full_text", "odd.name"],
    ]
    columns = column_layouts[record_id % 3]
    values = tweet | {
        "created_at": _maybe_replace(
            rng, _format_timestamp(rng, tweet["created_at"]), *_INVALID_TIMESTAMPS
        ),
        "reply_count": _maybe_replace(
            rng, tweet["reply_count"], "3.0", "1.2K", " 1", "9" * 19, "1\n"
        ),
        "image_url": rng.choice(["i.png", "N/A", "1e5", "9" * 20]),
    }
    fields = []
    for name in columns:
        value = "second" if name == "Username" else values.get(name.lower())
        text = rng.choice(["", "NaN"]) if value is None else str(value)
        needs_quotes = record_id % 7 == 0 or any(char in text for char in ',"\r\n')
        fields.append('"' + text.replace('"', '""') + '"' if needs_quotes else text)
    record = ",".join(fields)
    header = ",".join(columns)
    if record_id % 8 == 0:
        record = rng.choice(
            [None, "", record[:45], record + ",x", record + '"', header, "a\nb"]
        )
    return {
        "record_id": record_id,
        "file_name": f"export_{record_id % 6}.csv",
        "header_line": header,
        "csv_record": record,
    }


def _generate_token(rng: random.Random, plaintext: str | None) -> str:
    key = _maybe_replace(
        rng,
        rng.choice([sample_keys.OLD_KEY, sample_keys.CURRENT_KEY]).material,
        bytes(32),
    )
    token = fernet.encrypt(
        ("nan" if plaintext is None else plaintext).encode(), key, rng.randbytes(16)
    )
    tampered_token = token[:40] + ("A" if token[40] != "A" else "B") + token[41:]
    return rng.choice(
        [tampered_token, token[:-8], token + "\n", token.rstrip("="), *[token] * 20]
    )


def _generate_archive(rng: random.Random, tweets: list[dict]) -> list[dict]:
    rows = [
        tweet
        | {name: _generate_token(rng, tweet[name]) for name in schemas.ID_COLUMNS}
        | {
            "created_at": _format_timestamp(rng, tweet["created_at"]),
            "run_at": RUN_TIMES[index % 7],
        }
        for index, tweet in enumerate(tweets)
    ]
    rows[0] |= {"quote_count": 2**31 - 1, "user_id_str": "017", "id_str": None}
    rows[1]["created_at"] = _INVALID_TIMESTAMPS[1]
    rows[2]["conversation_id_str"] = None
    rows[3]["conversation_id_str"] = rows[1]["conversation_id_str"]
    rows[4]["conversation_id_str"] = rows[0]["conversation_id_str"]
    rows[5]["favorite_count"] = -(2**31) - 1
    return [*rows, rows[6]]


def _reports(
    rng: random.Random, run_times: list[datetime], sample_rate: float
) -> list[dict]:
    def make_row(run_at: datetime, username: str | None) -> dict:
        base_count = 90 if username in _HANDLES[::8] else 1
        count_columns = ("tweet_count", "retweet_count", "reply_count", "engagement")
        ratio_columns = ("engagement_rate", "retweet_engagement", "reply_engagement")
        edge_case_ratios = [
            1 / 3,
            1e-9,
            2.0,
            None,
            float("inf"),
            float("-inf"),
            float("nan"),
        ]
        return (
            {"username": username, "run_at": run_at}
            | {name: _maybe_replace(rng, base_count, None, 0) for name in count_columns}
            | {name: rng.choice(edge_case_ratios) for name in ratio_columns}
        )

    handles_by_run = {
        run_at: _HANDLES[8 * n : 8 * n + 8] for n, run_at in enumerate(RUN_TIMES)
    }
    return [
        *(
            make_row(run, name)
            for run in run_times
            for name in handles_by_run.get(run, "x")
            if rng.random() < sample_rate
        ),
        make_row(RUN_TIMES[2], None),
        *[make_row(RUN_TIMES[3], _HANDLES[24])] * 2,
        make_row(RUN_TIMES[4], _HANDLES[24]),
        make_row(RUN_TIMES[5], "ann"),
        make_row(RUN_TIMES[6], "giant") | {"engagement": 2**31},
    ]
