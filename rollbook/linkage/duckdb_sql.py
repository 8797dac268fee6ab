"""DuckDB reference SQL for the exact linkage queries. See `rollbook.operators.duckdb_sql`."""

from rollbook.operators.duckdb_sql import NAME, REVIEWED

# One row per record and linkage key (name or mailbox).
_LINKS = f"""(
    SELECT row_id, [{NAME}] AS link FROM {REVIEWED} WHERE concat({NAME}) <> ''
    UNION ALL
    SELECT row_id, [email_local] FROM {REVIEWED} WHERE email_local <> '')"""

PATRON_CLUSTERS = f"""
WITH RECURSIVE spokes AS (
    SELECT row_id, min(row_id) OVER (PARTITION BY link) AS hub FROM {_LINKS}),
steps (here, there) AS MATERIALIZED (FROM spokes UNION SELECT hub, row_id FROM spokes),
reach (origin, row_id) AS (
    SELECT row_id, row_id FROM reviewed ANTI JOIN (FROM spokes WHERE hub < row_id) USING (row_id)
    UNION
    SELECT origin, there FROM reach JOIN steps ON here = row_id WHERE there > origin)
SELECT row_id, cluster_id, count(*) OVER together AS cluster_size,
    count(*) FILTER (has_licenses = 'Yes') OVER together AS licensed_rows
FROM (SELECT row_id, min(origin) AS cluster_id FROM reach GROUP BY row_id)
JOIN reviewed USING (row_id)
WINDOW together AS (PARTITION BY cluster_id)"""
