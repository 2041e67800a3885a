"""Expected results of the data quality checks, expressed as DuckDB SQL."""

from pyspark.sql.types import DoubleType, LongType, StringType, StructField

from claque import schemas
from claque.operators.sql import (
    RECORDS_CTE,
    is_high,
    overflows,
    seconds_between,
    parse_timestamp,
)

_INPUT_KEYS = {
    "buzzer_reports": "username",
    "activity_reports": "username",
    "encrypted_tweets": "conversation_id_str",
}
_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS input_name, run_at, {key} AS key_value FROM {name}"
    for name, key in _INPUT_KEYS.items()
)


def _violation_check(field: StructField) -> tuple[str, str] | None:
    if field.name == "created_at":
        return (
            "bad_time",
            f"created_at IS NOT NULL AND {parse_timestamp('created_at')} IS NULL",
        )
    return {
        LongType(): ("overflow", overflows(field.name)),
        DoubleType(): ("not_finite", f"NOT isfinite({field.name})"),
    }.get(field.dataType)


def _column_profile_sql(field: StructField) -> str:
    name = field.name
    is_string = field.dataType == StringType()
    blank_count = (
        f"count(*) FILTER (replace({name}, ' ', '') = '')" if is_string else "NULL"
    )
    max_length = f"max(length({name}))" if is_string else "NULL"
    negative_count = (
        f"count(*) FILTER ({name} < 0)" if name in schemas.COUNTER_COLUMNS else "NULL"
    )
    return f"""
        SELECT '{name}' AS column_name, count(*) AS row_count,
               count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
               ({blank_count})::BIGINT AS blank_count, ({max_length})::BIGINT AS max_length,
               ({negative_count})::BIGINT AS negative_count
        FROM tweets"""


REJECTED_RECORDS_SQL = f"""
    WITH {RECORDS_CTE}
    SELECT record_id, file_name, reason, csv_record FROM records WHERE reason IS NOT NULL"""

INFER_CSV_TYPES_SQL = rf"""
    WITH {RECORDS_CTE},
    cells AS (
        SELECT file_name, column_name, fields[list_position(names, column_name)] AS text
        FROM (SELECT *, unnest(list_distinct(names)) AS column_name FROM records
              WHERE reason IS NULL OR reason IN ('bad_counter', 'bad_time'))),
    kinds AS (
        SELECT *, CASE
            WHEN text IS NULL THEN NULL
            WHEN regexp_full_match(text, '-?\d+') AND try_cast(text AS BIGINT) IS NOT NULL
                THEN 'integer'
            WHEN regexp_full_match(text, '-?\d+(\.\d+)?([eE][+-]?\d+)?') THEN 'decimal'
            WHEN {parse_timestamp("text")} IS NOT NULL THEN 'time' ELSE 'text' END AS kind
        FROM cells)
    SELECT file_name, column_name,
           CASE WHEN bool_and(kind = 'integer') THEN 'bigint'
                WHEN bool_and(kind IN ('integer', 'decimal')) THEN 'double'
                WHEN bool_and(kind = 'time') THEN 'timestamp' ELSE 'string' END AS inferred_type,
           count(*) - count(kind) AS null_values,
           count(*) FILTER (kind = 'integer') AS integer_values,
           count(*) FILTER (kind = 'decimal') AS decimal_values,
           count(*) FILTER (kind = 'time') AS time_values,
           count(*) FILTER (kind = 'text') AS text_values
    FROM kinds GROUP BY file_name, column_name"""

CHECK_INPUTS_SQL = f"""
    WITH keys AS ({_KEYS_SQL}),
    expected AS (
        SELECT run_at, unnest({list(_INPUT_KEYS)}) AS input_name, unnest([1, 2, 3]) AS place
        FROM (SELECT DISTINCT run_at FROM keys)),
    sizes AS (
        SELECT run_at, input_name, place, count(keys.run_at) AS row_count,
               count(DISTINCT key_value) AS distinct_keys
        FROM expected LEFT JOIN keys USING (run_at, input_name) GROUP BY ALL)
    SELECT run_at, input_name, row_count > 0 AS is_present, row_count, distinct_keys,
           arg_min(input_name, place) FILTER (row_count = 0) OVER (PARTITION BY run_at)
               AS first_missing
    FROM sizes"""

KEY_VIOLATIONS_SQL = f"""
    WITH counted AS (SELECT *, count(*) AS row_count FROM ({_KEYS_SQL}) GROUP BY ALL)
    SELECT input_name, run_at, key_value, reason, row_count FROM (
        SELECT *, 'null_key' AS reason FROM counted WHERE key_value IS NULL
        UNION ALL
        SELECT *, 'repeated_key' FROM counted WHERE key_value IS NOT NULL AND row_count > 1
        UNION ALL
        SELECT *, 'earlier_run' FROM counted c WHERE EXISTS (
            FROM counted e
            WHERE e.input_name = c.input_name AND e.key_value = c.key_value
              AND e.run_at < c.run_at))"""

LOAD_TYPE_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS input_name, run_at, {key} AS key_value, '{field.name}' AS column_name,
               '{offence[0]}' AS reason FROM {name} WHERE {offence[1]}"""
    for name, key in _INPUT_KEYS.items()
    for field in schemas.DATASET[name]
    if (offence := _violation_check(field))
)

RECONCILE_REPORTS_SQL = f"""
    WITH a AS (
        SELECT *, coalesce({is_high("engagement", "PARTITION BY run_at")}, false) AS high
        FROM activity_reports WHERE username IS NOT NULL),
    b AS (SELECT *, true AS listed FROM buzzer_reports WHERE username IS NOT NULL)
    SELECT run_at, username,
           CASE WHEN count(*) > 1 THEN 'repeated'
                WHEN count(high) = 0 THEN 'no_activity'
                WHEN bool_or(high AND listed IS NULL) THEN 'unlisted'
                WHEN bool_or(listed AND NOT high) THEN 'not_high'
                WHEN bool_or(listed AND (a.tweet_count IS DISTINCT FROM b.tweet_count
                                         OR a.retweet_count IS DISTINCT FROM b.retweet_count
                                         OR a.reply_count IS DISTINCT FROM b.reply_count
                                         OR a.engagement IS DISTINCT FROM b.engagement))
                    THEN 'differs' END AS finding,
           max(a.engagement) AS activity_engagement, max(b.engagement) AS buzzer_engagement
    FROM a FULL JOIN b USING (run_at, username)
    GROUP BY 1, 2 HAVING finding IS NOT NULL"""

TWEET_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    map(_column_profile_sql, schemas.FETCHED_TWEET)
)

ARRIVAL_DELAYS_SQL = f"""
    SELECT post_date, count(*) AS distinct_tweets, count(*) FILTER (delay < 0) AS early,
           count(*) FILTER (delay BETWEEN 0 AND 300) AS within_refresh,
           count(*) FILTER (delay BETWEEN 301 AND 3600) AS within_hour,
           count(*) FILTER (delay > 3600) AS late, max(delay) AS max_delay_seconds,
           sum(fetches - 1)::BIGINT AS extra_rows
    FROM (SELECT min(created_at)::DATE AS post_date, count(*) AS fetches,
                 {seconds_between("min(created_at)", "min(fetched_at)")} AS delay
          FROM tweets WHERE id_str IS NOT NULL AND created_at IS NOT NULL GROUP BY id_str)
    GROUP BY post_date"""
