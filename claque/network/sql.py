"""DuckDB reference queries for the network analyses. They compare all pairs, so use small data only."""

from claque.operators.sql import ACCOUNTS_CTE

_REPLIES = """replies AS (
    SELECT *, in_reply_to_screen_name_1 AS target FROM tweets
    WHERE username <> in_reply_to_screen_name_1)"""

_PARTNERS = f"""{_REPLIES}, partners AS (
    SELECT username, target AS partner FROM replies UNION SELECT target, username FROM replies)"""

_THREAD_REPLIES = """thread_replies AS (
    SELECT DISTINCT username, conversation_id_str AS thread, epoch_us(created_at) AS moment
    FROM tweets
    WHERE username IS NOT NULL AND conversation_id_str IS NOT NULL
      AND in_reply_to_screen_name_1 IS NOT NULL)"""

BUZZER_TARGETS_SQL = f"""
    WITH {ACCOUNTS_CTE}, {_REPLIES}
    SELECT target, count(DISTINCT username) AS repliers,
           count(DISTINCT username) FILTER (is_buzzer) AS buzzer_repliers,
           count(*) AS replies, count(*) FILTER (is_buzzer) AS buzzer_replies,
           count(*) FILTER (is_buzzer) / count(*) AS buzzer_share
    FROM (SELECT DISTINCT target, username, id_str FROM replies) JOIN accounts USING (username)
    GROUP BY target HAVING bool_or(is_buzzer)"""

MUTUAL_REPLY_PAIRS_SQL = f"""
    WITH {_REPLIES},
    directions AS (
        SELECT username, target, count(DISTINCT [id_str]) AS tweets,
               list_distinct(list(conversation_id_str)) AS threads
        FROM replies GROUP BY username, target)
    SELECT a.username AS username_a, b.username AS username_b, a.tweets AS a_to_b,
           b.tweets AS b_to_a, len(list_intersect(a.threads, b.threads)) AS shared_threads
    FROM directions a JOIN directions b ON a.target = b.username AND b.target = a.username
    WHERE a.username < b.username"""

REPLY_TRIANGLES_SQL = f"""
    WITH {_PARTNERS},
    closed AS (
        SELECT a.username, count(*) AS found
        FROM partners a JOIN partners b ON a.username = b.username AND a.partner < b.partner
        JOIN partners c ON c.username = a.partner AND c.partner = b.partner GROUP BY a.username)
    SELECT username, neighbours, coalesce(found, 0) AS triangles,
           coalesce(found, 0) / nullif(neighbours * (neighbours - 1) / 2, 0) AS clustering
    FROM (SELECT username, count(*) AS neighbours FROM partners GROUP BY username)
    LEFT JOIN closed USING (username)"""

REPLY_CORE_SQL = f"""
    WITH RECURSIVE {_PARTNERS},
    peeling AS (
        SELECT username, partner, false AS is_stable FROM partners
        UNION ALL
        SELECT username, partner, bool_and(stays) OVER ()
        FROM (SELECT *, count(*) OVER (PARTITION BY username) >= 5
                        AND count(*) OVER (PARTITION BY partner) >= 5 AS stays
              FROM peeling WHERE NOT is_stable)
        QUALIFY stays)
    SELECT * FROM (
        SELECT username, count(*) AS core_neighbours FROM peeling WHERE is_stable GROUP BY username)
    JOIN (SELECT username, count(*) AS neighbours FROM partners GROUP BY 1) USING (username)"""

BUZZER_DISTANCE_SQL = f"""
    WITH RECURSIVE {ACCOUNTS_CTE}, {_REPLIES},
    reached(username, hops, nearest_buzzer) USING KEY (username) AS (
        SELECT username, 0, username FROM accounts WHERE is_buzzer
        UNION ALL
        SELECT replies.username, min(hops) + 1, min(nearest_buzzer)
        FROM reached JOIN replies ON replies.target = reached.username
        WHERE replies.username NOT IN (SELECT username FROM recurring.reached)
        GROUP BY replies.username)
    SELECT username, hops, nearest_buzzer FROM accounts LEFT JOIN reached USING (username)"""

CO_REPLY_PAIRS_SQL = f"""
    WITH {_THREAD_REPLIES}
    SELECT a.username AS username_a, b.username AS username_b,
           count(DISTINCT thread) AS shared_threads,
           min(abs(a.moment - b.moment)) // 1000000 AS closest_seconds
    FROM thread_replies a JOIN thread_replies b USING (thread)
    WHERE a.username < b.username AND abs(a.moment - b.moment) <= 60000000
    GROUP BY 1, 2 HAVING shared_threads >= 2"""

COORDINATION_RINGS_SQL = f"""
    WITH RECURSIVE pairs AS ({CO_REPLY_PAIRS_SQL}),
    links AS (
        SELECT username_a AS username, username_b AS other FROM pairs
        UNION SELECT username_b, username_a FROM pairs),
    reaches AS (
        SELECT username, username AS lower_member FROM links
        UNION
        SELECT other, lower_member FROM reaches JOIN links USING (username)
        WHERE lower_member < other)
    SELECT username, ring, count(*) OVER (PARTITION BY ring) AS ring_size
    FROM (SELECT username, min(lower_member) AS ring FROM reaches GROUP BY username)"""

SIMILAR_ACCOUNTS_SQL = f"""
    WITH {_THREAD_REPLIES},
    members AS (
        SELECT *, count(*) OVER (PARTITION BY username) AS size
        FROM (SELECT DISTINCT username, thread FROM thread_replies) QUALIFY size >= 3)
    SELECT a.username AS username_a, b.username AS username_b, count(*) AS shared_threads,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM members a JOIN members b USING (thread) WHERE a.username < b.username
    GROUP BY a.username, b.username, a.size, b.size HAVING similarity >= 0.5"""
