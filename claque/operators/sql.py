"""Shared fragments of the simple, unoptimized DuckDB reference SQL for the queries.

The SQL expects each table of a dataset to be registered as a view of the same name.
"""

from claque import schemas
from claque.functions.csv_fields import NULL_MARKERS

TWEET_COLUMNS = ", ".join(schemas.TWEET.names)
ROW_ENGAGEMENT = "(coalesce(retweet_count, 0) + coalesce(reply_count, 0))"
NULL_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)


def activity_of(rows: str) -> str:
    """Return SQL for the activity report over a relation of tweets."""
    return f"""
        SELECT username, count(full_text) AS tweet_count,
               coalesce(sum(retweet_count), 0)::BIGINT AS retweet_count,
               coalesce(sum(reply_count), 0)::BIGINT AS reply_count,
               sum({ROW_ENGAGEMENT})::BIGINT AS engagement,
               sum({ROW_ENGAGEMENT}) / nullif(count(full_text), 0) AS engagement_rate
        FROM {rows} WHERE username IS NOT NULL GROUP BY username"""


def is_high(column: str, window: str = "") -> str:
    """Return SQL that checks whether a value exceeds three times the mean of its window."""
    return f"{column}::HUGEINT * count({column}) OVER ({window}) > 3 * sum({column}) OVER ({window})"


def buzzers_of(rows: str) -> str:
    """Return SQL for the buzzer report over a relation of tweets."""
    return f"""
        SELECT *, retweet_count / nullif(tweet_count, 0) AS retweet_engagement,
               reply_count / nullif(tweet_count, 0) AS reply_engagement
        FROM ({activity_of(rows)}) QUALIFY {is_high("engagement")}"""


def finite_or_null(column: str) -> str:
    """Return SQL that replaces infinite and NaN values with null."""
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def overflows(column: str) -> str:
    """Return SQL that checks whether an integer is outside the signed 32-bit range."""
    return f"coalesce({column} NOT BETWEEN -2147483648 AND 2147483647, false)"


def parse_timestamp(text: str) -> str:
    """Return SQL that parses a string as a wall-clock timestamp, or null if it is invalid."""
    time_pattern = r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    twitter_pattern = rf"(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z][a-z] \d\d {time_pattern} [+-]\d{{4}} \d{{4}}"
    iso_pattern = rf"\d{{4}}-\d\d-\d\d {time_pattern}(\.\d{{1,6}})?"
    return rf"""CASE
        WHEN regexp_full_match({text}, '{twitter_pattern}')
            THEN try_strptime({text}[5:20] || {text}[27:30], '%b %d %H:%M:%S %Y')
        WHEN regexp_full_match({text}, '{iso_pattern}([+-]\d\d:\d\d)?')
            THEN try_cast(regexp_extract({text}, '{iso_pattern}') AS TIMESTAMP) END"""


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the number of seconds from ``start`` to ``end``, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 1e6)::BIGINT"


ACCOUNTS_CTE = f"""accounts AS (
    SELECT *, {is_high("engagement")} AS is_buzzer FROM ({activity_of("tweets")}))"""

POSTS_CTE = f"""posts AS (
    SELECT username, id_str, created_at, max({ROW_ENGAGEMENT}) AS engagement FROM tweets
    WHERE username IS NOT NULL AND id_str IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL)"""

FETCHES_CTE = "fetches AS (SELECT * FROM tweets UNION ALL SELECT * FROM tweet_updates)"

_CSV_FIELD_PATTERN = r'"(?:[^"]|"")*"|[^",\r\n]*'
_BOUND_FIELDS = ", ".join(
    f"fields[list_position(names, '{name}')] AS {name}"
    for name in (*schemas.TWEET.names, "image_url")
)
_BAD_COUNTER = " OR ".join(
    rf"NOT regexp_full_match({name}, '-?\d{{1,18}}(\.0)?')"
    for name in schemas.COUNTER_COLUMNS
)
_TYPED_COUNTERS = ", ".join(
    f"try_cast(split_part({name}, '.', 1) AS BIGINT) AS {name}"
    for name in schemas.COUNTER_COLUMNS
)

RECORDS_CTE = f"""split_records AS (
    SELECT *, string_split(lower(header_line), ',') AS names,
           [CASE WHEN text NOT IN ({NULL_MARKERS_SQL}) THEN text END FOR text IN
               [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
                FOR field IN regexp_extract_all(',' || csv_record, ',({_CSV_FIELD_PATTERN})', 1)]] AS fields
    FROM raw_tweets
), records AS (
    SELECT *, CASE
        WHEN coalesce(csv_record, '') = '' THEN 'empty'
        WHEN NOT regexp_full_match(csv_record, '({_CSV_FIELD_PATTERN})(,({_CSV_FIELD_PATTERN}))*') THEN 'bad_quoting'
        WHEN len(fields) <> len(names) THEN 'field_count'
        WHEN {_BAD_COUNTER} THEN 'bad_counter'
        WHEN created_at IS NOT NULL AND {parse_timestamp("created_at")} IS NULL THEN 'bad_time'
        END AS reason
    FROM (SELECT *, {_BOUND_FIELDS} FROM split_records)
), readable AS (
    SELECT * REPLACE ({parse_timestamp("created_at")} AS created_at, {_TYPED_COUNTERS})
    FROM (SELECT record_id, {TWEET_COLUMNS}, image_url FROM records WHERE reason IS NULL))"""
