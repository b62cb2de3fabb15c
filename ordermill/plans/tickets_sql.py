"""Independent DuckDB statements of what the ticket jobs return, over the raw ``tickets`` and
``agents`` tables registered as views."""

# Bronze rows with their minutes, the gate and the silver qualification.
TICKET_STAGES_CTE = r"""
WITH bronze AS (
  SELECT ticket_id, agent_id, status, resolution_time, category, batch_date AS day FROM tickets
),
timed AS (
  SELECT *, CASE WHEN regexp_matches(t, '(?i)^(\d+)\s*h\s*(\d+)\s*m\s*(\d+)\s*s')
            THEN CAST(TRY_CAST(regexp_extract(t, '(?i)^(\d+)\s*h\s*(\d+)\s*m\s*(\d+)\s*s', 1) AS INTEGER) * 60
                 + TRY_CAST(regexp_extract(t, '(?i)^(\d+)\s*h\s*(\d+)\s*m\s*(\d+)\s*s', 2) AS INTEGER)
                 + CASE WHEN TRY_CAST(regexp_extract(t, '(?i)^(\d+)\s*h\s*(\d+)\s*m\s*(\d+)\s*s', 3) AS BIGINT) >= 30
                        THEN 1 ELSE 0 END AS INTEGER) END AS minutes
  FROM (SELECT *, regexp_replace(resolution_time, '^\s+|\s+$', '', 'g') AS t FROM bronze)
),
gated AS (
  SELECT * FROM timed WHERE ticket_id <> '' AND agent_id <> '' AND resolution_time <> ''
),
silver AS (
  SELECT g.ticket_id, g.agent_id, a.agent_name, a.team_lead_id,
         upper(regexp_replace(g.status, '^\s+|\s+$', '', 'g')) AS status, g.minutes, g.category, g.day
  FROM gated g JOIN agents a ON a.agent_id = g.agent_id
  WHERE a.team_lead_id IN ('TL01', 'TL02', 'TL03', 'TL04', 'TL05', 'TL06', 'TL07', 'TL08')
    AND upper(regexp_replace(g.status, '^\s+|\s+$', '', 'g')) = 'RESOLVED' AND g.minutes > 15
),
gold AS (
  SELECT * FROM silver s
  WHERE s.day = (SELECT min(day) FROM silver x WHERE x.agent_id = s.agent_id)
)
"""


def _with(body: str) -> str:
    return TICKET_STAGES_CTE + body


TICKET_BRONZE_LOAD_SQL = _with("SELECT * FROM bronze")
TICKET_RESOLUTION_MINUTES_SQL = _with("SELECT ticket_id, agent_id, day, resolution_time, minutes FROM timed")
TICKET_QUALIFY_SQL = _with("SELECT * FROM silver")
TICKET_GOLD_SQL = _with("SELECT * FROM gold")
TEAM_LEAD_RESOLVED_REPORT_SQL = _with("""
SELECT team_lead_id, count(*) AS total_resolved_tickets FROM gold GROUP BY 1 ORDER BY 2 DESC
""")
AGENT_DAILY_RESOLVED_REPORT_SQL = _with("""
SELECT agent_id, agent_name, day, count(*) AS resolved_count FROM gold GROUP BY 1, 2, 3 ORDER BY 1, 3
""")
TICKET_STATUS_COUNTS_SQL = "SELECT status, count(*) AS count FROM tickets GROUP BY status ORDER BY 2 DESC"
TICKET_STAGE_COUNTS_SQL = _with("""
SELECT 'bronze' AS stage, count(*) AS rows FROM bronze
UNION ALL SELECT 'gated', count(*) FROM gated
UNION ALL SELECT 'timed', count(*) FROM gated WHERE minutes IS NOT NULL
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'gold', count(*) FROM gold
""")
TICKET_DAILY_INTAKE_SQL = r"""
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day,
       lower(regexp_replace(category, '^\s+|\s+$', '', 'g')) AS category,
       count(*) AS tickets, count(DISTINCT CASE WHEN ticket_id <> '' THEN ticket_id END) AS distinct_tickets
FROM tickets GROUP BY 1, 2 ORDER BY 1, 2
"""
TICKET_STREAM_GOLD_SQL = TICKET_GOLD_SQL

# Pairs of an agent's tickets that were open at the same time.
AGENT_TICKET_OVERLAPS_SQL = r"""
WITH t AS (
  SELECT DISTINCT agent_id, ticket_id, created_at AS since, created_at + to_minutes(minutes) AS until
  FROM (SELECT *, regexp_extract(regexp_replace(resolution_time, '^\s+|\s+$', '', 'g'),
                                 '(?i)^(\d+)\s*h\s*(\d+)\s*m\s*(\d+)\s*s', ['h', 'm', 's']) AS x,
               TRY_CAST(x['h'] AS INTEGER) * 60 + TRY_CAST(x['m'] AS INTEGER) + (TRY_CAST(x['s'] AS BIGINT) >= 30)::INTEGER AS minutes
        FROM tickets)
  WHERE ticket_id <> '' AND agent_id <> '' AND minutes > 0
)
SELECT a.agent_id, a.ticket_id AS ticket_a, b.ticket_id AS ticket_b,
       max(epoch_us(least(a.until, b.until)) - epoch_us(greatest(a.since, b.since))) / 60e6 AS overlap_minutes
FROM t a JOIN t b ON a.agent_id = b.agent_id AND a.ticket_id < b.ticket_id AND a.since < b.until AND b.since < a.until
GROUP BY ALL
"""
