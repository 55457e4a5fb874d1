"""Reference SQL (DuckDB dialect) for the statistics over the event feed.

Each constant states, over views named after the tables, what the job of the same name returns.
"""

from __future__ import annotations

from timelake.jobs.timeline_sql import FLATTENED_EVENTS_SQL, TENANT_MONTHLY_REPORTS_SQL, period_columns

_KINDS, _LEVELS = ("diagnosis", "diagnosticHypothesis"), ("chapter", "block", "leaf")

_ELEMENTS = " UNION ALL ".join(
    f"SELECT rowid_ AS id, '{kind}' AS kind, unnest(event.{kind}) AS e FROM numbered" for kind in _KINDS)
_NUMBERED = "numbered AS (SELECT *, row_number() OVER () AS rowid_ FROM timeline_events)"

MONTHLY_DIAGNOSIS_COUNTS_SQL = f"""
WITH {_NUMBERED},
periods AS (SELECT rowid_, eventId, tenantId, updatedAt, {period_columns('updatedAt')} FROM numbered
            WHERE eventId IS NOT NULL AND tenantId IS NOT NULL),
newest AS (SELECT * FROM periods WHERE ano IS NOT NULL
           QUALIFY updatedAt = max(updatedAt) OVER (PARTITION BY tenantId, ano, mes, eventId)),
elements AS ({_ELEMENTS}),
codes AS ({" UNION ALL ".join(f"SELECT id, kind, '{level}' AS level, e.{level}.code AS code FROM elements" for level in _LEVELS)}),
months AS (SELECT tenantId, ano, mes, count(DISTINCT eventId) AS month_events FROM newest GROUP BY ALL)
SELECT kind, tenantId, ano, mes, level, code, count(DISTINCT eventId) AS events, any_value(month_events) AS month_events
FROM newest JOIN codes ON id = rowid_ JOIN months USING (tenantId, ano, mes)
WHERE code IS NOT NULL
GROUP BY kind, tenantId, ano, mes, level, code
"""

HYPOTHESIS_OUTCOMES_SQL = """
WITH h AS (SELECT DISTINCT eventId, h.leaf.code AS code FROM (SELECT eventId, unnest(event.diagnosticHypothesis) AS h FROM timeline_events)
           WHERE eventId IS NOT NULL AND h.leaf.code IS NOT NULL),
     d AS (SELECT DISTINCT eventId, d.leaf.code AS code FROM (SELECT eventId, unnest(event.diagnosis) AS d FROM timeline_events)
           WHERE eventId IS NOT NULL AND d.leaf.code IS NOT NULL)
SELECT h.code AS hypothesis_code, d.code AS diagnosis_code, count(*) AS events,
       (SELECT count(*) FROM h AS g WHERE g.code = h.code) AS hypothesis_events
FROM h LEFT JOIN d USING (eventId) GROUP BY h.code, d.code
"""

CODE_CATALOG_SQL = f"""
WITH {_NUMBERED}, elements AS ({_ELEMENTS}),
uses AS (SELECT 'chapter' AS level, e.chapter.code AS code, e.chapter.title AS title, NULL AS parent FROM elements
         UNION ALL SELECT 'block', e.block.code, e.block.title, e.chapter.code FROM elements
         UNION ALL SELECT 'leaf', e.leaf.code, e.leaf.title, e.block.code FROM elements),
titles AS (SELECT level, code, title, row_number() OVER (PARTITION BY level, code ORDER BY count(*) DESC, title) AS rn
           FROM uses WHERE title IS NOT NULL GROUP BY level, code, title),
parents AS (SELECT level, code, parent, row_number() OVER (PARTITION BY level, code ORDER BY count(*) DESC, parent) AS rn
            FROM uses WHERE parent IS NOT NULL GROUP BY level, code, parent)
SELECT level, code, t.title, p.parent AS parent_code, count(*) AS uses, count(DISTINCT u.title) AS titles, count(DISTINCT u.parent) AS parents
FROM uses u LEFT JOIN (FROM titles WHERE rn = 1) t USING (level, code) LEFT JOIN (FROM parents WHERE rn = 1) p USING (level, code)
WHERE code IS NOT NULL GROUP BY level, code, t.title, p.parent
"""

# The report of every month twice, from all documents and from those on time, compared row by row.
REPORT_CORRECTIONS_SQL = f"""
WITH months AS (SELECT y AS ano, m AS mes, make_timestamp(y + m // 12, m % 12 + 1, 1, 0, 0, 0) AS month_end FROM range(2023, 2025) t(y), range(1, 13) u(m)),
deliveries AS (SELECT ano, mes, min(started_at) AS delivered_at FROM months JOIN ingest_runs
               ON outcome = 'completed' AND epoch_us(started_at) >= epoch_us(month_end) GROUP BY ano, mes),
today AS ({TENANT_MONTHLY_REPORTS_SQL}),
periods AS (SELECT *, {period_columns('updatedAt')} FROM timeline_events),
delivered AS (WITH timeline_events AS (SELECT p.* EXCLUDE (ano, mes) FROM periods p JOIN deliveries USING (ano, mes)
                                       WHERE receivedAt <= delivered_at) {TENANT_MONTHLY_REPORTS_SQL})
SELECT t.*, CASE WHEN d.ano IS NULL THEN 'added' ELSE 'changed' END AS change
FROM today t JOIN deliveries USING (ano, mes)
LEFT JOIN delivered d ON d.tenantId = t.tenantId AND d.ano = t.ano AND d.mes = t.mes AND d.eventId IS NOT DISTINCT FROM t.eventId
WHERE d IS DISTINCT FROM t
"""
