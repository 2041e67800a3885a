"""DuckDB SQL queries that reproduce the results of the batch jobs."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    TimestampNTZType,
)

from claque import schemas
from claque.operators.sql import (
    NULL_MARKERS_SQL,
    RECORDS_CTE,
    ROW_ENGAGEMENT,
    activity_of,
    buzzers_of,
    finite_or_null,
    is_high,
    overflows,
    parse_timestamp,
)


def _build_join_sql(buzzers: str, activity: str, per_run: bool = False) -> str:
    return f"""
        SELECT username, b.tweet_count AS tweet_count_buzzers,
               b.retweet_count AS retweet_count_buzzers, b.reply_count AS reply_count_buzzers,
               b.engagement AS engagement_buzzers,
               {finite_or_null("b.engagement_rate")} AS engagement_rate_buzzers,
               {finite_or_null("retweet_engagement")} AS retweet_engagement,
               {finite_or_null("reply_engagement")} AS reply_engagement,
               a.tweet_count AS tweet_count_user_activity, a.retweet_count, a.reply_count,
               a.engagement AS engagement_user_activity,
               {finite_or_null("a.engagement_rate")} AS engagement_rate_user_activity
               {", run_at" if per_run else ""}
        FROM {buzzers} b JOIN {activity} a USING (username{", run_at" if per_run else ""})"""


def _get_columns_of_type(spec: schemas.TableSpec, data_type: DataType) -> list[str]:
    return [field.name for field in spec.schema if field.dataType == data_type]


def _build_invalid_row_predicate(spec: schemas.TableSpec) -> str:
    timestamp_columns = _get_columns_of_type(spec, TimestampNTZType())
    predicates = [
        f"({name} IS NOT NULL AND {parse_timestamp(name)} IS NULL)"
        for name in timestamp_columns
    ]
    return " OR ".join(
        [*predicates, *map(overflows, _get_columns_of_type(spec, IntegerType()))]
    )


def _stored(spec: schemas.TableSpec) -> str:
    exprs = {name: name for name in spec.schema.names}
    exprs |= {
        name: f"try_cast({name} AS INTEGER)"
        for name in _get_columns_of_type(spec, IntegerType())
    }
    exprs |= {
        name: finite_or_null(name) for name in _get_columns_of_type(spec, DoubleType())
    }
    exprs |= {
        name: parse_timestamp(name)
        for name in _get_columns_of_type(spec, TimestampNTZType())
    }
    return ", ".join(f"{expr} AS {name}" for name, expr in exprs.items())


def _build_load_cte(spec: schemas.TableSpec, source: str) -> str:
    """Build a recursive CTE that replays the loads in run order, tracking the accepted runs."""
    return f"""
        WITH RECURSIVE incoming AS (SELECT *, {spec.key} AS key FROM {source}),
        batches AS (
            SELECT row_number() OVER (ORDER BY run_at) AS step, run_at, count(*) AS batch_rows,
                   CASE WHEN bool_or({_build_invalid_row_predicate(spec)}) THEN 'bad_value'
                        WHEN count(key) < count(*) THEN 'null_key'
                        WHEN count(DISTINCT key) < count(*) THEN 'repeated_key' END AS fault
            FROM incoming GROUP BY run_at),
        clashes AS (
            SELECT a.run_at, list(DISTINCT b.run_at) AS with_runs
            FROM incoming a JOIN incoming b USING (key) GROUP BY a.run_at),
        loading AS (
            SELECT 0::BIGINT AS step, NULL::TIMESTAMP AS run_at, NULL::VARCHAR AS outcome,
                   0::BIGINT AS batch_rows, 0::BIGINT AS table_rows, []::TIMESTAMP[] AS accepted
            UNION ALL
            SELECT step, run_at, outcome, batch_rows,
                   table_rows + if(outcome = 'loaded', batch_rows, 0),
                   if(outcome = 'loaded', list_append(accepted, run_at), accepted)
            FROM (
                SELECT b.*, l.table_rows, l.accepted, coalesce(
                    fault, if(list_has_any(with_runs, accepted), 'known_key', 'loaded')) AS outcome
                FROM loading l JOIN batches b ON b.step = l.step + 1
                LEFT JOIN clashes c ON c.run_at = b.run_at))"""


_LOAD_INPUTS = {
    schemas.USER_ACTIVITY: "activity_reports",
    schemas.POTENTIAL_BUZZERS: "buzzer_reports",
    schemas.BUZZERS_USER_ACTIVITY: f"({_build_join_sql('buzzer_reports', 'activity_reports', True)})",
    schemas.ENCRYPTED_DATA: "encrypted_tweets",
}


def _build_loaded_table_sql(spec: schemas.TableSpec) -> str:
    return f"""{_build_load_cte(spec, _LOAD_INPUTS[spec])}
        SELECT {_stored(spec)} FROM incoming
        WHERE run_at IN (SELECT run_at FROM loading WHERE outcome = 'loaded')"""


INGEST_SNAPSHOT_SQL = f"WITH {RECORDS_CTE} SELECT * FROM readable"

DETECT_BUZZERS_JOB_SQL = f"WITH {RECORDS_CTE} {buzzers_of('readable')}"

USER_ACTIVITY_REPORT_SQL = f"""
    SELECT *, row_number() OVER (ORDER BY engagement DESC, tweet_count DESC, username) AS report_row
    FROM ({activity_of("tweets")})"""

POTENTIAL_BUZZERS_SQL = buzzers_of("tweets")

SINGLE_FILE_EXPORT_SQL = POTENTIAL_BUZZERS_SQL

BUZZERS_USER_ACTIVITY_SQL = _build_join_sql(
    f"({buzzers_of('tweets')})", f"({activity_of('tweets')})"
)

JOINED_REPORT_PREVIEW_SQL = f"""{BUZZERS_USER_ACTIVITY_SQL}
    ORDER BY engagement_buzzers DESC, username LIMIT 20"""

JOIN_REPORTS_JOB_SQL = _build_join_sql(
    "buzzer_reports", "activity_reports", per_run=True
)

LOAD_WAREHOUSE_JOB_SQL = " UNION ALL ".join(f"""({_build_load_cte(spec, source)}
        SELECT '{spec.name}' AS table_name, run_at, outcome, batch_rows, table_rows
        FROM loading WHERE step > 0)""" for spec, source in _LOAD_INPUTS.items())

LOAD_USER_ACTIVITY_SQL = _build_loaded_table_sql(schemas.USER_ACTIVITY)

LOAD_POTENTIAL_BUZZERS_SQL = _build_loaded_table_sql(schemas.POTENTIAL_BUZZERS)

LOAD_BUZZERS_USER_ACTIVITY_SQL = _build_loaded_table_sql(schemas.BUZZERS_USER_ACTIVITY)

LOAD_ENCRYPTED_DATA_SQL = _build_loaded_table_sql(schemas.ENCRYPTED_DATA)

LOAD_DATABASE_SQL = LOAD_USER_ACTIVITY_SQL

RAW_TO_WAREHOUSE_JOB_SQL = f"""
    WITH {RECORDS_CTE},
    joined AS ({_build_join_sql(f"({buzzers_of('readable')})", f"({activity_of('readable')})")})
    SELECT {_stored(schemas.BUZZERS_USER_ACTIVITY)} FROM joined
    WHERE NOT EXISTS (FROM joined WHERE {_build_invalid_row_predicate(schemas.BUZZERS_USER_ACTIVITY)})"""

_NULLIFY_MARKERS_SQL = ", ".join(
    f"CASE WHEN {name} NOT IN ({NULL_MARKERS_SQL}) THEN {name} END AS {name}"
    for name in _get_columns_of_type(schemas.ENCRYPTED_DATA, StringType())
)

CSV_EXPORT_ROUNDTRIP_SQL = f"SELECT * REPLACE ({_NULLIFY_MARKERS_SQL}) FROM tweets"

_ISO_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"

READMIT_RECORDS_JOB_SQL = rf"""
    WITH {RECORDS_CTE}, retried AS (
        SELECT username, try_cast(split_part(retweet_count, '.', 1) AS BIGINT) AS retweet_count,
               try_cast(split_part(reply_count, '.', 1) AS BIGINT) AS reply_count,
               CASE WHEN regexp_full_match(created_at, '{_ISO_TIMESTAMP_PATTERN}(Z|[+-]\d\d:\d\d)?')
                   THEN try_cast(regexp_extract(created_at, '{_ISO_TIMESTAMP_PATTERN}') AS TIMESTAMP)
               WHEN regexp_full_match(created_at, '\d\d/\d\d/\d\d ([01]?\d|2[0-3])\.\d\d')
                   THEN try_strptime(created_at[:6] || '20' || created_at[7:], '%d/%m/%Y %H.%M')
               END AS mended_time
        FROM records WHERE reason = 'bad_time'
    ), totals AS (
        SELECT username, count(mended_time) AS readmitted, max(mended_time) AS last_readmitted_at,
               sum({ROW_ENGAGEMENT})::BIGINT AS engagement,
               sum({ROW_ENGAGEMENT}) FILTER (mended_time IS NULL) AS earlier
        FROM (FROM readable UNION ALL BY NAME FROM retried WHERE mended_time IS NOT NULL)
        WHERE username IS NOT NULL GROUP BY username)
    SELECT * EXCLUDE (earlier), coalesce({is_high("earlier")}, false) AS was_buzzer,
           {is_high("engagement")} AS is_buzzer
    FROM totals"""
