"""DuckDB reference queries for the results of the maintenance jobs."""

from claque import schemas
from claque.operators.sql import (
    ACCOUNTS_CTE,
    FETCHES_CTE,
    ROW_ENGAGEMENT,
    activity_of,
    finite_or_null,
    is_high,
)

_TWEET_COLUMNS_DESC = ", ".join(
    f"{name} DESC NULLS LAST" for name in schemas.TWEET.names
)

UPSERT_TWEETS_SQL = f"""
    WITH {FETCHES_CTE}
    SELECT * FROM fetches WHERE id_str IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_str ORDER BY fetched_at DESC, {_TWEET_COLUMNS_DESC}) = 1"""

UPSERT_USER_ACTIVITY_SQL = f"""
    SELECT * EXCLUDE (run_at), min(run_at) OVER (PARTITION BY username) AS first_run_at,
           run_at AS last_run_at
    FROM (SELECT * REPLACE ({finite_or_null("engagement_rate")} AS engagement_rate) FROM activity_reports)
    WHERE username IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY username
        ORDER BY run_at DESC, engagement DESC NULLS LAST, tweet_count DESC NULLS LAST,
                 retweet_count DESC NULLS LAST, reply_count DESC NULLS LAST,
                 engagement_rate DESC NULLS LAST) = 1"""

INCREMENTAL_REFRESH_SQL = f"""
    WITH {ACCOUNTS_CTE}, {FETCHES_CTE}
    SELECT *, username IN (SELECT username FROM accounts WHERE is_buzzer) AS was_buzzer,
           {is_high("engagement")} AS is_buzzer
    FROM ({activity_of("fetches")})"""

BACKFILL_DAILY_TOTALS_SQL = f"""
    SELECT post_date, count(*) AS distinct_tweets, sum(engagement)::BIGINT AS engagement,
           count(*) FILTER (only_updated) AS added_tweets, bool_or(updated) AS is_touched
    FROM (
        SELECT created_at::DATE AS post_date, bool_and(is_update) AS only_updated,
               bool_or(is_update) AS updated,
               first({ROW_ENGAGEMENT} ORDER BY fetched_at DESC, {ROW_ENGAGEMENT} DESC) AS engagement
        FROM (SELECT *, false AS is_update FROM tweets UNION ALL SELECT *, true FROM tweet_updates)
        WHERE id_str IS NOT NULL AND created_at IS NOT NULL GROUP BY post_date, id_str)
    GROUP BY post_date"""
