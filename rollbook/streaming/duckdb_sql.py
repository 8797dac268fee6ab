"""DuckDB SQL for the streaming jobs' final output tables. See `rollbook.operators.duckdb_sql`."""

from rollbook.operators.duckdb_sql import (
    ALUMNI_ADDRESS,
    ASSESS_CELLS,
    EDITS,
    IDENTITY,
    LATEST_LOOKUPS,
    LEDGER,
    LOOKUP_CELLS,
    NAME,
    PERSON,
    SIGNUPS,
    after_rules,
    each,
    columns_equal,
)

STREAM_LATEST_SIGNUPS = f"""
SELECT {IDENTITY}, signup_id, file_name, department, min(signup_id) OVER alike AS first_signup_id,
    count(*) OVER alike AS signup_count
FROM {SIGNUPS}
WINDOW alike AS (PARTITION BY {IDENTITY})
QUALIFY signup_id = max(signup_id) OVER alike"""

STREAM_SIGNUP_VOLUME = f"""
SELECT date_trunc('hour', registered_at) AS hour_start, label, count(*) AS signup_count,
    count(*) FILTER (received_at > registered_at + INTERVAL 72 HOUR) AS late_count
FROM {SIGNUPS}
WHERE registered_at IS NOT NULL
GROUP BY hour_start, label"""

STREAM_KNOWN_SCREEN = f"""
SELECT signup_id, email_local,
    EXISTS (FROM {LEDGER} l WHERE {columns_equal("l", "s", IDENTITY)}) AS known_identity,
    EXISTS (FROM {LEDGER} l WHERE {columns_equal("l", "s", NAME)}) AS known_name,
    email_local <> '' AND email_local IN (SELECT email_local FROM {LEDGER}) AS known_email,
    {ALUMNI_ADDRESS} AS alumni_email
FROM {SIGNUPS} s"""

STREAM_REPEAT_ALERTS = f"""
SELECT email_local, count(*) AS identities, sum(size)::BIGINT AS signup_count,
    min(first_id) AS first_signup_id, list_sort(list(first_id))[2] AS repeat_signup_id
FROM (SELECT email_local, count(*) AS size, min(signup_id) AS first_id
      FROM {SIGNUPS} WHERE email_local <> '' GROUP BY email_local, {IDENTITY})
GROUP BY email_local
HAVING identities > 1"""

STREAM_RETRY_BURSTS = f"""
WITH gaps AS (
    SELECT *, registered_at > lag(registered_at) OVER in_time + INTERVAL 30 MINUTE AS opens
    FROM {SIGNUPS} WHERE email <> '' AND registered_at IS NOT NULL
    WINDOW in_time AS (PARTITION BY email ORDER BY registered_at))
SELECT email, min(registered_at) AS burst_start, max(registered_at) AS burst_end,
    count(*) AS signup_count, count(DISTINCT [{NAME}, label]) AS identities
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY email ORDER BY registered_at) AS burst
      FROM gaps)
GROUP BY email, burst
HAVING signup_count > 1"""

_LATEST_CELLS = each(
    """coalesce(last(e.{0} ORDER BY edited_at, edit_id) FILTER (e.{0} IS NOT NULL), max(l.{0}))
        AS {0}""",
    LOOKUP_CELLS,
)

STREAM_REVIEW_MERGE = f"""
SELECT row_id, {_LATEST_CELLS}, count(edit_id) AS edit_count
FROM {LEDGER} l LEFT JOIN {EDITS} e USING (row_id)
GROUP BY row_id
HAVING bool_or(removed) IS NOT TRUE"""

_LOOKED_UP = f"""(
    SELECT *, 'new' AS batch_id, {each("'' AS {0}", ASSESS_CELLS)}
    FROM ({STREAM_LATEST_SIGNUPS}) JOIN {LATEST_LOOKUPS} USING ({PERSON})
    WHERE removed IS NOT TRUE)"""

STREAM_LOOKUP_ASSESS = f"""
SELECT signup_id, lookup_id, label, actions, email_text, followup_due
FROM {after_rules(_LOOKED_UP)}"""
