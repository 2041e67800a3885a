"""DuckDB batch queries that compute the expected final output of each streaming job."""

from claque.operators.sql import (
    FETCHES_CTE,
    POSTS_CTE,
    ROW_ENGAGEMENT,
    activity_of,
    buzzers_of,
    is_high,
)

STREAM_REFRESH_REPORTS_SQL = buzzers_of("tweets")

STREAM_ACTIVITY_WITHOUT_REPEATS_SQL = f"""
    WITH {FETCHES_CTE},
    counting AS (
        SELECT * FROM fetches WHERE id_str IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY username, id_str
            ORDER BY fetched_at DESC, coalesce(retweet_count, 0) DESC,
                     coalesce(reply_count, 0) DESC, full_text IS NULL) = 1)
    {activity_of("counting")}"""

STREAM_WINDOW_TOTALS_SQL = f"""
    SELECT time_bucket(INTERVAL 5 MINUTE, created_at) AS window_start,
           count(*) FILTER (NOT is_late) AS timely_rows, count(*) FILTER (is_late) AS late_rows,
           coalesce(sum({ROW_ENGAGEMENT}) FILTER (NOT is_late), 0)::BIGINT AS engagement
    FROM (SELECT *, fetched_at > created_at + INTERVAL 1 HOUR AS is_late FROM tweets)
    WHERE created_at IS NOT NULL GROUP BY window_start"""

STREAM_WATCHLIST_SQL = """
    SELECT id_str, t.username, created_at, fetched_at, listed_at, listed_engagement
    FROM tweets t
    ASOF JOIN (SELECT username, run_at AS listed_at, max(engagement) AS listed_engagement
               FROM buzzer_reports WHERE username IS NOT NULL GROUP BY ALL) l
        ON t.username = l.username AND fetched_at >= listed_at"""

STREAM_BURST_ALERTS_SQL = f"""
    WITH {POSTS_CTE}
    SELECT username, window_start, count(*) AS posts
    FROM (SELECT username, time_bucket(INTERVAL 5 MINUTE, created_at)
                           - unnest([INTERVAL 0 MINUTE, INTERVAL 5 MINUTE]) AS window_start
          FROM posts)
    GROUP BY username, window_start HAVING count(*) >= 5"""

STREAM_FLAG_ALERTS_SQL = f"""
    WITH timed AS (
        SELECT *, epoch_us(fetched_at) - min(epoch_us(fetched_at)) OVER () AS elapsed FROM tweets),
    thirds AS (
        SELECT *, least(floor(elapsed / greatest(max(elapsed) OVER (), 1) * 3), 2) AS third
        FROM timed),
    delivered AS (SELECT *, dense_rank() OVER (ORDER BY third) AS delivery FROM thirds),
    totals AS (
        SELECT refresh, username, sum({ROW_ENGAGEMENT})::BIGINT AS engagement,
               max(fetched_at) AS latest
        FROM (SELECT DISTINCT delivery AS refresh FROM delivered)
        JOIN delivered ON delivery <= refresh WHERE username IS NOT NULL GROUP BY ALL),
    flags AS (
        SELECT *, {is_high("engagement", "PARTITION BY refresh")} AS is_buzzer,
               3 * avg(engagement) OVER (PARTITION BY refresh) AS threshold,
               max(latest) OVER (PARTITION BY refresh) AS as_of
        FROM totals)
    SELECT refresh, as_of, username, if(is_buzzer, 'gained', 'lost') AS change, engagement,
           threshold
    FROM flags
    QUALIFY is_buzzer <> lag(is_buzzer, 1, false) OVER (PARTITION BY username ORDER BY refresh)"""
