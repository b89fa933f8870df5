"""Check SQL (DuckDB dialect) stating what some jobs return.

Each statement reads the raw tables as views named ``tower_messages``,
``bronze_archive`` and ``tower_registry``.  Jobs that depend on strict JSON
parsing are checked against a plain-Python model in the test suite instead,
because SQL engines' JSON readers differ from it in strictness.
"""

from __future__ import annotations

# Messages delivered more than once.
REDELIVERED_MESSAGES_SQL = """
SELECT message_id, count(*) AS deliveries, min(publish_ts) AS publish_ts
FROM tower_messages
GROUP BY message_id
HAVING count(*) >= 2
"""

# Latest registry version per tower; a value its duplicate-free rows disagree
# on (NULL against a value included) is NULL.
TOWER_REGISTRY_CURRENT_SQL = """
WITH rows AS (SELECT DISTINCT tower_id, province, technology, valid_from FROM tower_registry),
versions AS (
  SELECT tower_id, valid_from,
         count(*) AS n,
         count(province) AS np, min(province) AS pmin, max(province) AS pmax,
         count(technology) AS nt, min(technology) AS tmin, max(technology) AS tmax
  FROM rows GROUP BY tower_id, valid_from
),
judged AS (
  SELECT tower_id, valid_from,
         (np = 0 OR (np = n AND pmin = pmax)) AS p_ok,
         (nt = 0 OR (nt = n AND tmin = tmax)) AS t_ok,
         pmin, tmin
  FROM versions
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tower_id ORDER BY valid_from DESC) AS rn,
         count(*) OVER (PARTITION BY tower_id) AS versions
  FROM judged
)
SELECT tower_id, valid_from,
       CASE WHEN p_ok THEN pmin END AS province,
       CASE WHEN t_ok THEN tmin END AS technology,
       versions,
       NOT (p_ok AND t_ok) AS conflicting
FROM ranked WHERE rn = 1
"""

# Every registry version with its validity interval and conflict flag.
TOWER_REGISTRY_HISTORY_SQL = """
WITH rows AS (SELECT DISTINCT tower_id, province, technology, valid_from FROM tower_registry),
versions AS (
  SELECT tower_id, valid_from,
         count(*) AS n,
         count(province) AS np, min(province) AS pmin, max(province) AS pmax,
         count(technology) AS nt, min(technology) AS tmin, max(technology) AS tmax
  FROM rows GROUP BY tower_id, valid_from
)
SELECT tower_id, valid_from,
       lead(valid_from) OVER (PARTITION BY tower_id ORDER BY valid_from) AS valid_to,
       CASE WHEN np = 0 OR (np = n AND pmin = pmax) THEN pmin END AS province,
       CASE WHEN nt = 0 OR (nt = n AND tmin = tmax) THEN tmin END AS technology,
       NOT ((np = 0 OR (np = n AND pmin = pmax)) AND (nt = 0 OR (nt = n AND tmin = tmax)))
         AS conflicting
FROM versions
"""

ORACLE_SQL: dict[str, str] = {
    "redelivered_messages": REDELIVERED_MESSAGES_SQL,
    "tower_registry_current": TOWER_REGISTRY_CURRENT_SQL,
    "tower_registry_history": TOWER_REGISTRY_HISTORY_SQL,
}
