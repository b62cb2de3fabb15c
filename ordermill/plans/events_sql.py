"""DuckDB statements of what the event reports return."""

PURCHASE_LAST_VIEW_SQL = """
SELECT DISTINCT p.event_id AS purchase_id, p.user_id, p.ts AS purchase_ts, v.view_id, v.view_ts
FROM events p
LEFT JOIN (SELECT user_id, ts AS view_ts, max(event_id) AS view_id FROM events
           WHERE event_type = 'view' AND user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL) v
  ON v.user_id = p.user_id AND v.view_ts = (SELECT max(w.ts) FROM events w
     WHERE w.event_type = 'view' AND w.user_id = p.user_id AND w.ts < p.ts)
WHERE p.event_type = 'purchase' AND p.user_id IS NOT NULL AND p.ts IS NOT NULL
"""

EVENT_BURSTS_SQL = """
WITH e AS (SELECT DISTINCT event_id, event_type, ts FROM events WHERE event_type IS NOT NULL AND ts IS NOT NULL)
SELECT event_id, event_type, ts, count(*) OVER (PARTITION BY event_type ORDER BY ts
    RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS previous_hour
FROM e
"""

EVENT_SESSIONS_SQL = """
WITH e AS (SELECT event_id, user_id, ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
gaps AS (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS before FROM e),
numbered AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR ts - before > INTERVAL 30 MINUTE)
             OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM gaps)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS events
FROM numbered GROUP BY user_id, visit
"""

CLICK_PURCHASES_SQL = """
WITH known AS (SELECT DISTINCT event_id, user_id, ts, event_type FROM events
               WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IN ('click', 'purchase'))
SELECT c.event_id AS click_id, c.user_id, c.ts AS click_ts,
       arg_min(p.event_id, (p.ts, p.event_id)) AS purchase_id, min(p.ts) AS purchase_ts
FROM known c LEFT JOIN known p ON p.event_type = 'purchase' AND p.user_id = c.user_id
     AND p.ts > c.ts AND p.ts <= c.ts + INTERVAL 24 HOUR
WHERE c.event_type = 'click'
GROUP BY ALL
"""
