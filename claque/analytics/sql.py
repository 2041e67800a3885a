"""DuckDB reference queries that define the expected results of the analytics queries."""

from claque.operators.sql import (
    ACCOUNTS_CTE,
    FETCHES_CTE,
    POSTS_CTE,
    ROW_ENGAGEMENT,
    is_high,
    seconds_between,
    parse_timestamp,
)

_FACTORS_CTE = """factors AS (
    SELECT unnest([1, 2, 3, 5, 10]) AS factor, count(*) AS size, sum(engagement) AS held
    FROM accounts)"""

_HASHTAGS_CTE = r"""tagged AS (
    SELECT *, lower(unnest(regexp_extract_all(full_text, '#([\p{L}\p{Nd}_]+)', 1))) AS hashtag
    FROM tweets WHERE username IS NOT NULL)"""

BUZZER_FACTOR_SWEEP_SQL = f"""
    WITH {ACCOUNTS_CTE}, {_FACTORS_CTE}
    SELECT factor, size AS accounts, held / size AS mean_engagement,
           factor * (held / size) AS threshold, count(username) AS buzzers,
           coalesce(sum(engagement), 0)::BIGINT AS buzzer_engagement
    FROM factors LEFT JOIN accounts ON engagement * size > factor * held
    GROUP BY factor, size, held"""

ACCOUNT_STANDING_SQL = f"""
    WITH {ACCOUNTS_CTE}
    SELECT * EXCLUDE (is_buzzer), retweet_count / nullif(tweet_count, 0) AS retweet_engagement,
           reply_count / nullif(tweet_count, 0) AS reply_engagement,
           rank() OVER (ORDER BY engagement DESC) AS engagement_rank,
           sum(engagement) OVER (ORDER BY engagement DESC) / nullif(sum(engagement) OVER (), 0)
               AS cumulative_share,
           is_buzzer
    FROM accounts"""

BUZZERS_WITHOUT_REPEATS_SQL = f"""
    WITH numbered AS (
        SELECT *, {ROW_ENGAGEMENT} AS drawn, row_number() OVER (
            PARTITION BY username, id_str ORDER BY fetched_at DESC, {ROW_ENGAGEMENT} DESC) AS age
        FROM tweets WHERE username IS NOT NULL),
    totals AS (
        SELECT username, sum(drawn)::BIGINT AS raw_engagement,
               (sum(drawn) FILTER (age = 1 OR id_str IS NULL))::BIGINT AS engagement
        FROM numbered GROUP BY username)
    SELECT *, {is_high("raw_engagement")} AS was_buzzer, {is_high("engagement")} AS is_buzzer
    FROM totals QUALIFY was_buzzer OR is_buzzer"""

BUZZERS_BY_USER_ID_SQL = f"""
    WITH handles AS (
        SELECT user_id_str, username, sum({ROW_ENGAGEMENT})::BIGINT AS drawn
        FROM tweets WHERE user_id_str IS NOT NULL GROUP BY ALL),
    authors AS (
        SELECT user_id_str, sum(drawn)::BIGINT AS engagement, count(username) AS usernames,
               first(username ORDER BY drawn DESC, username) FILTER (username IS NOT NULL)
                   AS top_username,
               max(drawn) FILTER (username IS NOT NULL) AS top_username_engagement
        FROM handles GROUP BY user_id_str)
    SELECT * FROM authors QUALIFY {is_high("engagement")}"""

BUZZERS_BY_LANGUAGE_SQL = f"""
    SELECT *, 3 * avg(engagement) OVER (PARTITION BY lang) AS threshold
    FROM (SELECT coalesce(lower(lang), 'und') AS lang, username, count(full_text) AS tweet_count,
                 sum({ROW_ENGAGEMENT})::BIGINT AS engagement
          FROM tweets WHERE username IS NOT NULL GROUP BY 1, 2)
    QUALIFY {is_high("engagement", "PARTITION BY lang")}"""

ROBUST_BUZZERS_SQL = f"""
    WITH {ACCOUNTS_CTE},
    quartiles AS (
        SELECT list(engagement ORDER BY engagement)[ceil(count(*) / 4)::BIGINT] AS q1,
               list(engagement ORDER BY engagement)[ceil(3 * count(*) / 4)::BIGINT] AS q3
        FROM accounts)
    SELECT username, engagement, q3 + 3 * (q3 - q1) AS fence, is_buzzer
    FROM accounts JOIN quartiles ON engagement > q3 + 3 * (q3 - q1)"""

BUZZER_TIERS_SQL = f"""
    WITH RECURSIVE {ACCOUNTS_CTE},
    passes AS (
        SELECT username, engagement, 0 AS tier, 0::DOUBLE AS threshold, false AS flagged
        FROM accounts
        UNION ALL
        SELECT username, engagement, tier + 1, 3 * avg(engagement) OVER (),
               engagement > 0 AND {is_high("engagement")}
        FROM (SELECT *, bool_or(flagged OR tier = 0) OVER () AS goes_on FROM passes)
        WHERE goes_on AND NOT flagged)
    SELECT username, engagement, tier, threshold FROM passes WHERE flagged"""

ROLLING_WEEK_BUZZERS_SQL = f"""
    WITH dated AS (
        SELECT username, created_at::DATE AS day, {ROW_ENGAGEMENT} AS drawn
        FROM tweets WHERE username IS NOT NULL AND created_at IS NOT NULL)
    SELECT *, 3 * avg(engagement) OVER (PARTITION BY window_end) AS threshold
    FROM (SELECT window_end, username, sum(drawn)::BIGINT AS engagement,
                 count(DISTINCT day) AS active_days
          FROM (SELECT DISTINCT day AS window_end FROM dated)
          JOIN dated ON day BETWEEN window_end - 6 AND window_end GROUP BY ALL)
    QUALIFY {is_high("engagement", "PARTITION BY window_end")}"""

BUZZER_FLAG_SPELLS_SQL = f"""
    WITH replays AS (
        SELECT day, row_number() OVER (ORDER BY day) AS replay, day = max(day) OVER () AS is_final
        FROM (SELECT DISTINCT fetched_at::DATE AS day FROM tweets)),
    flagged AS (
        SELECT * FROM (
            SELECT day, replay, is_final, username, sum({ROW_ENGAGEMENT}) AS engagement
            FROM replays JOIN tweets ON fetched_at::DATE <= day
            WHERE username IS NOT NULL GROUP BY ALL)
        QUALIFY {is_high("engagement", "PARTITION BY day")})
    SELECT username, min(day) AS first_date, max(day) AS last_date, count(*) AS replays,
           bool_or(is_final) AS is_current
    FROM (SELECT *, replay - row_number() OVER (PARTITION BY username ORDER BY day) AS spell
          FROM flagged)
    GROUP BY username, spell"""

USERNAME_HISTORY_SQL = """
    WITH sightings AS (
        SELECT user_id_str, created_at, min(username) AS username FROM tweets
        WHERE user_id_str IS NOT NULL AND username IS NOT NULL AND created_at IS NOT NULL
        GROUP BY user_id_str, created_at),
    changes AS (
        SELECT * FROM sightings
        QUALIFY username IS DISTINCT FROM
            lag(username) OVER (PARTITION BY user_id_str ORDER BY created_at))
    SELECT user_id_str, row_number() OVER history AS version_no, username,
           created_at AS valid_from, lead(created_at) OVER history AS valid_to
    FROM changes WINDOW history AS (PARTITION BY user_id_str ORDER BY created_at)"""

COUNTER_GROWTH_SQL = f"""
    WITH {FETCHES_CTE},
    steps AS (
        SELECT *, value - lag(value) OVER history AS change,
               (epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER history)) / 3.6e9 AS elapsed
        FROM (SELECT id_str, fetched_at, max({ROW_ENGAGEMENT}) AS value
              FROM fetches WHERE id_str IS NOT NULL GROUP BY ALL)
        WINDOW history AS (PARTITION BY id_str ORDER BY fetched_at))
    SELECT id_str, count(*) AS readings, arg_min(value, fetched_at) AS first_engagement,
           arg_max(value, fetched_at) AS last_engagement, max(change / elapsed) AS peak_per_hour,
           count(*) FILTER (change < 0) AS falls
    FROM steps GROUP BY id_str HAVING count(*) > 1"""

HOURLY_ACTIVITY_SQL = f"""
    WITH {ACCOUNTS_CTE},
    grid AS (
        SELECT range::INTEGER AS hour_of_day, unnest([false, true]) AS is_buzzer FROM range(24)),
    flagged AS (
        SELECT tweets.*, hour(created_at) AS hour_of_day, is_buzzer
        FROM tweets JOIN accounts USING (username))
    SELECT grid.*, count(full_text) AS tweet_count, count(DISTINCT username) AS accounts,
           sum({ROW_ENGAGEMENT})::BIGINT AS engagement
    FROM grid LEFT JOIN flagged USING (hour_of_day, is_buzzer) GROUP BY ALL"""

ARCHIVE_POSTING_HOURS_SQL = f"""
    SELECT run_at, hour({parse_timestamp("created_at")})::INTEGER AS hour_of_day,
           count(*) AS row_count, sum({ROW_ENGAGEMENT})::BIGINT AS engagement
    FROM encrypted_tweets GROUP BY ALL"""

ACCOUNT_HOUR_PROFILE_SQL = f"""
    WITH {POSTS_CTE},
    hours AS (
        SELECT username, hour(created_at)::INTEGER AS hour_of_day, count(*) AS size,
               count(*) / sum(count(*)) OVER (PARTITION BY username) AS part
        FROM posts GROUP BY 1, 2)
    SELECT username, sum(size)::BIGINT AS posts, count(*) AS active_hours,
           first(hour_of_day ORDER BY size DESC, hour_of_day) AS peak_hour,
           coalesce(sum(size) FILTER (hour_of_day <= 5), 0) / sum(size) AS night_share,
           sum(part * log2(1 / part)) AS hour_entropy
    FROM hours GROUP BY username"""

POSTING_SESSIONS_SQL = f"""
    WITH {POSTS_CTE},
    marked AS (
        SELECT *, created_at > lag(created_at) OVER (
            PARTITION BY username ORDER BY created_at) + INTERVAL 30 MINUTE AS after_pause
        FROM posts)
    SELECT username, min(created_at) AS started_at, max(created_at) AS ended_at,
           count(*) AS posts, sum(engagement)::BIGINT AS engagement
    FROM (SELECT *, count(*) FILTER (after_pause) OVER (
              PARTITION BY username ORDER BY created_at) AS pauses FROM marked)
    GROUP BY username, pauses"""

_PREVIOUS_POST_TIME = "lag(created_at) OVER (PARTITION BY username ORDER BY created_at)"

POSTING_CADENCE_SQL = f"""
    WITH {POSTS_CTE},
    gaps AS (
        SELECT username, {seconds_between(_PREVIOUS_POST_TIME, "created_at")} AS gap
        FROM posts QUALIFY gap IS NOT NULL)
    SELECT username, count(*) + 1 AS posts,
           list(gap ORDER BY gap)[(count(*) + 1) // 2] AS median_gap,
           first(gap ORDER BY alike DESC, gap) AS common_gap,
           max(alike) / count(*) AS common_share, max(gap) AS longest_gap
    FROM (SELECT *, count(*) OVER (PARTITION BY username, gap) AS alike FROM gaps)
    GROUP BY username HAVING count(*) + 1 >= 10"""

HASHTAG_AMPLIFICATION_SQL = f"""
    WITH {ACCOUNTS_CTE}, {_HASHTAGS_CTE}
    SELECT hashtag, count(*) AS uses, count(DISTINCT username) AS accounts,
           count(*) FILTER (is_buzzer) AS buzzer_uses,
           count(DISTINCT username) FILTER (is_buzzer) AS buzzers,
           count(*) FILTER (is_buzzer) / count(*) AS buzzer_share
    FROM (SELECT DISTINCT hashtag, username, id_str FROM tagged WHERE id_str IS NOT NULL)
    JOIN accounts USING (username) GROUP BY hashtag"""

TRENDING_HASHTAGS_SQL = f"""
    WITH {_HASHTAGS_CTE},
    daily AS (
        SELECT hashtag, created_at::DATE AS post_date, count(DISTINCT username) AS accounts
        FROM tagged WHERE created_at IS NOT NULL GROUP BY ALL)
    SELECT d.hashtag, d.post_date, d.accounts, coalesce(sum(e.accounts), 0) / 7 AS baseline
    FROM daily d LEFT JOIN daily e
        ON e.hashtag = d.hashtag AND e.post_date BETWEEN d.post_date - 7 AND d.post_date - 1
    WHERE d.post_date >= (SELECT min(created_at)::DATE + 7 FROM tweets WHERE username IS NOT NULL)
    GROUP BY 1, 2, 3
    HAVING d.accounts >= 5 AND 7 * d.accounts > 3 * coalesce(sum(e.accounts), 0)"""

COPY_PASTE_CAMPAIGNS_SQL = r"""
    SELECT array_to_string(words, ' ') AS message, count(DISTINCT username) AS accounts,
           count(DISTINCT id_str) AS distinct_tweets, min(created_at) AS first_at,
           max(created_at) AS last_at
    FROM (SELECT *, [word FOR word IN regexp_split_to_array(lower(full_text), '[ \t\r\n]')
                     IF word <> '' AND NOT regexp_matches(word, '^(@|#|https?://)')] AS words
          FROM tweets WHERE username IS NOT NULL)
    WHERE len(words) >= 5 GROUP BY message HAVING count(DISTINCT username) >= 3"""

CONVERSATION_SUMMARY_SQL = f"""
    WITH {ACCOUNTS_CTE}
    SELECT conversation_id_str,
           min(username) FILTER (id_str = conversation_id_str) AS root_username,
           count(DISTINCT id_str) AS distinct_tweets,
           count(DISTINCT id_str) FILTER (is_buzzer) AS buzzer_tweets,
           count(DISTINCT username) AS accounts,
           min(created_at) AS first_at, max(created_at) AS last_at
    FROM tweets LEFT JOIN accounts USING (username)
    WHERE conversation_id_str IS NOT NULL AND id_str IS NOT NULL GROUP BY conversation_id_str"""

ENGAGEMENT_ROLLUP_SQL = f"""
    WITH {ACCOUNTS_CTE},
    labelled AS (
        SELECT username, {ROW_ENGAGEMENT} AS drawn,
               coalesce(nullif(trim(lower(lang), ' '), ''), 'unknown') AS lang,
               coalesce(nullif(trim(lower(location_1), ' '), ''), 'unknown') AS place
        FROM tweets)
    SELECT ['lang_place', 'lang', 'place', 'total'][grouping(lang, place) + 1] AS group_level,
           lang, place, count(DISTINCT username) AS accounts,
           count(DISTINCT username) FILTER (is_buzzer) AS buzzers, sum(drawn)::BIGINT AS engagement,
           coalesce(sum(drawn) FILTER (is_buzzer), 0)::BIGINT AS buzzer_engagement
    FROM labelled JOIN accounts USING (username)
    GROUP BY CUBE (lang, place) HAVING count(*) > 0"""

RULE_ACCURACY_SQL = f"""
    WITH {ACCOUNTS_CTE}, {_FACTORS_CTE},
    verdicts AS (
        SELECT username, arg_max(is_buzzer, review_id) AS verdict
        FROM account_reviews WHERE is_buzzer IS NOT NULL GROUP BY username)
    SELECT factor, count(*) FILTER (flagged AND verdict) AS true_positives,
           count(*) FILTER (flagged AND NOT verdict) AS false_positives,
           count(*) FILTER (NOT flagged AND verdict) AS false_negatives,
           count(*) FILTER (NOT flagged AND NOT verdict) AS true_negatives,
           true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
           true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
    FROM (SELECT factor, verdict, engagement * size > factor * held AS flagged
          FROM factors LEFT JOIN (FROM accounts JOIN verdicts USING (username)) ON true)
    GROUP BY factor"""

TOP_TWEETS_PER_BUZZER_SQL = f"""
    WITH {ACCOUNTS_CTE},
    best AS (
        SELECT username, id_str, full_text, {ROW_ENGAGEMENT} AS tweet_engagement
        FROM tweets WHERE id_str IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY username, id_str
            ORDER BY tweet_engagement DESC, full_text DESC NULLS LAST) = 1)
    SELECT username, (row_number() OVER (
               PARTITION BY username ORDER BY tweet_engagement DESC, id_str
           ))::INTEGER AS tweet_rank,
           id_str, full_text, tweet_engagement, engagement AS account_engagement
    FROM best JOIN accounts USING (username) WHERE is_buzzer QUALIFY tweet_rank <= 3"""

EXACT_HASHTAG_REACH_SQL = f"""
    WITH {_HASHTAGS_CTE}
    SELECT hashtag, span, count(DISTINCT created_at::DATE) AS active_days,
           count(DISTINCT username) AS accounts
    FROM (SELECT *, unnest(['all', date_trunc('week', created_at)::DATE::VARCHAR]) AS span
          FROM tagged WHERE created_at IS NOT NULL)
    GROUP BY hashtag, span"""

EXACT_MENTIONS_SQL = """
    SELECT lower(handle) AS handle, count(*) AS mentions
    FROM (SELECT unnest(regexp_extract_all(full_text, '@([A-Za-z0-9_]+)', 1)) AS handle FROM tweets)
    GROUP BY 1"""
