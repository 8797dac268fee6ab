"""DuckDB SQL reference queries for the reports. See `rollbook.operators.duckdb_sql`."""

from rollbook.operators.duckdb_sql import (
    ADMITTED,
    ALUMNI_ADDRESS,
    ASSESS_CELLS,
    EDITS,
    IDENTITY,
    LATEST_LOOKUPS,
    LEDGER,
    LOOKUP_CELLS,
    MAILBOX_NAME,
    NAME,
    PERSON,
    REVIEWED,
    RUN_DATE,
    SIGNUPS,
    WHITE_SPACE,
    after_rules,
    corrected,
    each,
    flagged,
    parse_iso_date,
    columns_equal,
    warning_text,
)

_WARNINGS = "alumni_email, repeated_name, known_name, repeated_email, known_email"
_LEDGER_COLUMNS = (
    f"number, {IDENTITY}, department, registered_at, batch_id, warnings, processed, email_local, "
    f"{LOOKUP_CELLS}, {ASSESS_CELLS}"
)
_EDITED_CELLS = f"""(
    UNPIVOT (FROM {EDITS} WHERE row_id IS NOT NULL)
    ON {LOOKUP_CELLS} INTO NAME column_name VALUE cell)"""

FEED_DELIVERY_GAPS = f"""
WITH dated AS (
    SELECT *, split_part(file_name, '_', 1) AS source_name,
        try_strptime(regexp_extract(file_name, '^[^_]*_([0-9]{{8}})', 1), '%Y%m%d')::DATE
            AS file_day
    FROM {SIGNUPS} WHERE year(file_day) > 0),
expected AS (
    SELECT source_name, DATE '2025-11-20' + unnest(range(13))::INTEGER AS file_day
    FROM (SELECT DISTINCT source_name FROM dated))
SELECT source_name, file_day, count(DISTINCT file_name) AS file_count,
    count(signup_id) AS signup_count, (min(received_at)::DATE - file_day)::INTEGER AS days_late
FROM expected LEFT JOIN dated USING (source_name, file_day)
GROUP BY source_name, file_day"""

SIGNUP_WARNINGS = f"""
SELECT signup_id, {IDENTITY}, batch_id, {_WARNINGS}, {warning_text()} AS warnings
FROM {flagged(ADMITTED)}"""

SIGNUP_OUTCOMES = f"""
WITH traced AS (
    SELECT signup_id, batch_id, max(signup_id) OVER (PARTITION BY {IDENTITY}) AS kept_signup_id,
        (SELECT max(row_id) FROM {LEDGER} l WHERE {columns_equal("l", "s", IDENTITY)}) AS ledger_row_id
    FROM {SIGNUPS} s WHERE batch_id <> '')
SELECT signup_id, batch_id,
    CASE WHEN signup_id < kept_signup_id THEN 'superseded'
        WHEN ledger_row_id IS NOT NULL THEN 'known' ELSE 'admitted' END AS outcome,
    kept_signup_id, ledger_row_id
FROM traced
UNION ALL
SELECT signup_id, '', 'untagged', NULL, NULL FROM {SIGNUPS} WHERE batch_id = ''"""

INTAKE_SUMMARY = f"""
SELECT o.batch_id, count(*) AS signup_count,
    {each("count(*) FILTER (outcome = '{0}') AS {0}", "superseded, known, admitted")},
    {each("count(*) FILTER (f.{0}) AS {0}", _WARNINGS)},
    count(*) FILTER ({each("f.{0}", _WARNINGS, " OR ")}) AS flagged
FROM ({SIGNUP_OUTCOMES}) o LEFT JOIN {flagged(ADMITTED)} f USING (signup_id)
WHERE o.batch_id <> ''
GROUP BY o.batch_id"""

KNOWN_MATCH_EVIDENCE = f"""
WITH ways AS (
    SELECT signup_id, row_id, 'name' AS way FROM {ADMITTED} JOIN {LEDGER} USING ({NAME})
    UNION ALL
    SELECT signup_id, row_id, 'email' FROM {ADMITTED} JOIN {LEDGER} USING (email_local)
    WHERE email_local <> '')
SELECT signup_id, count(*) FILTER (way = 'name') AS name_matches,
    count(*) FILTER (way = 'email') AS email_matches,
    count(*) - count(DISTINCT row_id) AS both_matches,
    count(DISTINCT row_id) FILTER (has_licenses = 'Yes') AS licensed_matches,
    max(row_id) AS latest_row_id, arg_max(label, row_id) AS latest_label
FROM ways JOIN {LEDGER} USING (row_id)
GROUP BY signup_id"""

REPEAT_GROUPS = " UNION ALL ".join(
    f"""
    SELECT '{match_on}' AS match_on, signup_id, min(signup_id) OVER alike AS group_id,
        count(*) OVER alike AS group_size,
        row_number() OVER (alike ORDER BY signup_id) AS member_no,
        count(DISTINCT email) OVER alike AS distinct_emails
    FROM {ADMITTED} WHERE {condition}
    WINDOW alike AS (PARTITION BY {keys})
    QUALIFY group_size > 1"""
    for match_on, keys, condition in [
        ("name", NAME, "true"),
        ("email", "email_local", "email_local <> ''"),
    ]
)

READMITTED_AFTER_RELABEL = f"""
SELECT signup_id, a.label AS claimed_label, max(row_id) AS ledger_row_id,
    arg_max(l.label, row_id) AS ledger_label, count(*) AS match_count,
    contains(arg_max(actions, row_id), 'CHANGE_TO_') AS was_corrected
FROM {ADMITTED} a JOIN {LEDGER} l USING ({PERSON})
GROUP BY signup_id, a.label"""

IDENTITY_KEY_COMPARISON = " UNION ALL ".join(
    f"""
    SELECT '{key_name}' AS key_name, coalesce(sum(size - 1), 0)::BIGINT AS superseded,
        count(*) FILTER (in_ledger) AS known, count(*) FILTER (NOT in_ledger) AS admitted,
        coalesce(max(size), 0) AS largest_group
    FROM (SELECT size, EXISTS (FROM {LEDGER} l WHERE {columns_equal("l", "s", keys)}) AS in_ledger
          FROM (SELECT {keys}, count(*) AS size FROM {SIGNUPS} WHERE batch_id <> ''
                GROUP BY {keys}) s)"""
    for key_name, keys in [
        ("identity", IDENTITY),
        ("name_email", PERSON),
        ("name", NAME),
        ("email", "email"),
    ]
)

LEDGER_INTEGRITY = " UNION ALL ".join(
    f"SELECT row_id, '{violation}' AS problem, number FROM {REVIEWED} {condition}"
    for violation, condition in {
        "repeated_number": "QUALIFY count(number) OVER (PARTITION BY number) > 1",
        "missing_number": "WHERE number IS NULL AND batch_id = ''",
        "repeated_identity": f"QUALIFY count(*) OVER (PARTITION BY {IDENTITY}) > 1",
        "stale_email_local": f"WHERE email_local <> {MAILBOX_NAME}",
        "unknown_label": "WHERE label NOT IN ('Alumni', 'Staff', 'Faculty/PhD', 'Student')",
        "bad_followup": f"WHERE followup_due <> '' AND {parse_iso_date('followup_due')} IS NULL",
        "missing_processed": "WHERE processed IS NULL",
    }.items()
)

NUMBER_GAPS = """
SELECT below + 1 AS gap_start, number - 1 AS gap_end, number - 1 - below AS missing
FROM (SELECT number, lag(number, 1, 0) OVER (ORDER BY number) AS below
      FROM reviewed WHERE number > 0)
WHERE number - below > 1"""

MISSED_ALUMNI_ADDRESSES = rf"""
SELECT row_id, email, regexp_extract(email, '\.[wW][A-Za-z]([0-9]{{2}})@', 1) AS class_year,
    {ALUMNI_ADDRESS} AS fits_pattern, grad_year = 'ALUM' AS confirmed
FROM {REVIEWED}
WHERE class_year <> '' AND NOT contains(warnings, 'ALUMNI_EMAIL')"""

REREGISTRATION_HISTORY = f"""
SELECT row_id, email_local, row_number() OVER visits AS visit_no,
    lag(row_id) OVER visits AS previous_row_id, first_value(row_id) OVER visits AS first_row_id,
    (processed - lag(processed) OVER visits)::INTEGER AS days_since,
    [{NAME}] <> lag([{NAME}]) OVER visits AS name_changed,
    label <> lag(label) OVER visits AS label_changed
FROM {LEDGER}
WHERE email_local <> '' AND processed IS NOT NULL
WINDOW visits AS (PARTITION BY email_local ORDER BY processed, row_id)
QUALIFY visit_no > 1"""

EMAIL_DOMAIN_PROFILE = f"""
SELECT translate(trim(regexp_extract(email, '@([^@]*)$', 1), {WHITE_SPACE}),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS mail_domain,
    count(*) AS row_count, count(DISTINCT email) AS addresses,
    count(*) FILTER (grad_year <> '') AS looked_up, count(*) FILTER (grad_year = 'ALUM') AS alumni,
    count(*) FILTER (has_duplicate = 'Yes') AS duplicates,
    alumni / nullif(looked_up, 0) AS alumni_share
FROM {REVIEWED}
GROUP BY mail_domain"""

ALUMNI_LICENSE_AUDIT = f"""
SELECT max(row_id) FILTER (has_licenses IN ('Yes', 'No')) AS license_row_id,
    max(row_id) FILTER (grad_year <> '') AS status_row_id, {PERSON}, count(*) AS row_count,
    coalesce(max(row_id) FILTER (contains(actions, 'UNASSIGN_LICENSES')) >= license_row_id, false)
        AS unassign_logged
FROM {REVIEWED}
WHERE email <> ''
GROUP BY {PERSON}
HAVING arg_max(grad_year, row_id) FILTER (grad_year <> '') = 'ALUM'
    AND arg_max(has_licenses, row_id) FILTER (has_licenses IN ('Yes', 'No')) = 'Yes'"""

LOG_CODE_TRENDS = f"""
WITH monthly AS (
    SELECT row_id, warnings, actions, coalesce(strftime(processed, '%Y-%m'), '') AS intake_month,
        count(*) OVER (PARTITION BY intake_month) AS month_rows
    FROM {LEDGER}),
runs AS (
    SELECT *, unnest(regexp_extract_all(text, '[A-Z_]+')) AS code
    FROM (UNPIVOT monthly ON warnings, actions INTO NAME log_name VALUE text))
SELECT intake_month, log_name, code, count(*) AS mentions, count(DISTINCT row_id) AS row_count,
    row_count / max(month_rows) AS share
FROM runs
WHERE contains(code, '_') AND NOT starts_with(code, '_')
GROUP BY intake_month, log_name, code"""

RULE_DECISIONS = f"""
SELECT row_id,
    CASE WHEN reached THEN 'assessed' WHEN batch_id <> '' THEN 'followup_pending'
        ELSE 'settled' END AS reach,
    old_label, label AS new_label, codes, draft_code
FROM {after_rules(REVIEWED)}"""

FOLLOWUP_CALENDAR = f"""
SELECT *, (sum(scheduled_now + carried_over) OVER (ORDER BY due_date))::BIGINT AS cumulative
FROM (SELECT {parse_iso_date("followup_due")} AS due_date,
          count(*) FILTER ('PICK_ACCOUNT' IN codes) AS scheduled_now,
          count(*) - scheduled_now AS carried_over
      FROM {after_rules(REVIEWED)} GROUP BY due_date)
WHERE due_date IS NOT NULL"""

LABEL_CORRECTIONS = f"""
SELECT old_label, label AS new_label, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY old_label) AS share
FROM {after_rules(REVIEWED)}
WHERE reached
GROUP BY old_label, label"""

LICENSE_BALANCE = f"""
SELECT grouping(r.label) = 1 AS is_total, coalesce(r.label, '') AS label, count(*) AS row_count,
    count(*) FILTER (has_licenses = 'Yes') AS held,
    count(*) FILTER ('UNASSIGN_LICENSES' IN codes) AS to_unassign,
    count(*) FILTER ('ASSIGN_LICENSES' IN codes) AS to_assign,
    count(*) FILTER ('ASSIGN_IF_KEPT' IN codes) AS to_assign_if_kept,
    count(*) FILTER ('CREATE_ACCOUNT' IN codes) AS to_create,
    held - to_unassign + to_assign AS projected_low,
    projected_low + to_assign_if_kept + to_create AS projected_high
FROM {after_rules(REVIEWED)} r
GROUP BY ROLLUP (r.label)"""

_REOPENED = f"""(
    SELECT * REPLACE ('new' AS batch_id, '' AS followup_due),
        regexp_extract_all(actions, '[A-Z_]+') AS earlier
    FROM {REVIEWED} r WHERE r.batch_id = '')"""

REASSESS_HISTORY = f"""
SELECT row_id, old_label AS label, r.label AS new_label,
    list_filter(codes, lambda code: NOT list_contains(earlier, code)) AS missed_codes
FROM {after_rules(_REOPENED)} r
WHERE missed_codes <> []"""

ASSESS_POLICY_COMPARISON = f"""
SELECT c.logged AS current_actions, l.logged AS legacy_actions, count(*) AS row_count,
    min(row_id) AS first_row_id, c.logged = l.logged AS agree
FROM {after_rules(REVIEWED)} c JOIN {after_rules(REVIEWED, legacy=True)} l USING (row_id)
GROUP BY c.logged, l.logged"""

RELABEL_UNTIL_STABLE = f"""
WITH RECURSIVE walk AS (
    SELECT row_id, grad_year, notes, [label] AS label_path, {corrected("label")} AS following
    FROM {REVIEWED}
    UNION ALL
    SELECT row_id, grad_year, notes, label_path || [following], {corrected("following")}
    FROM walk WHERE NOT list_contains(label_path, following))
SELECT row_id, label_path, following = label_path[-1] AS settles
FROM walk
WHERE list_contains(label_path, following) AND len(label_path) > 1"""

REVIEW_CHANGES = f"""
SELECT row_id,
    CASE WHEN l.row_id IS NULL THEN 'added' WHEN r.row_id IS NULL THEN 'deleted'
        ELSE 'edited' END AS change_type,
    list_sort(list_filter(
        [{each("if(l.{0} IS DISTINCT FROM r.{0}, '{0}', NULL)", _LEDGER_COLUMNS)}],
        lambda name: name IS NOT NULL AND l.row_id = r.row_id)) AS changed_columns
FROM {LEDGER} l FULL JOIN {REVIEWED} r USING (row_id)
WHERE change_type <> 'edited' OR changed_columns <> []"""

_UNANSWERED_COLUMNS = each(
    "if({0} IN ('Yes', 'No'), [], ['{0}'])",
    "in_backend, has_duplicate, has_licenses",
    " || ",
)

REVIEW_QUEUE = f"""
SELECT row_id, row_number() OVER (ORDER BY processed NULLS LAST, row_id) AS queue_position,
    open_columns, 'followup_due' IN open_columns AS skips_rules
FROM (SELECT *,
          if(regexp_full_match(grad_year, 'ALUM|N/A|Unknown|-?[0-9]+'), [], ['grad_year'])
          || {_UNANSWERED_COLUMNS}
          || if(followup_due = '' OR {parse_iso_date("followup_due")} <= {RUN_DATE}, [], ['followup_due'])
          AS open_columns
      FROM {REVIEWED} WHERE batch_id <> '')
WHERE open_columns <> []"""

WARNING_YIELD = f"""
WITH outcomes AS (
    SELECT r.row_id IS NULL AS gone, r.has_duplicate = 'Yes' AS doubled,
        r.grad_year = 'ALUM' AS graduate, gone OR doubled OR graduate AS hit,
        list_filter([{each("upper('{0}')", _WARNINGS)}], lambda c: contains(l.warnings, c)) AS codes
    FROM {LEDGER} l LEFT JOIN reviewed r ON l.row_id = r.row_id
    WHERE l.batch_id <> '')
SELECT code, count(*) AS row_count, count(*) FILTER (gone) AS deleted,
    count(*) FILTER (doubled) AS duplicates, count(*) FILTER (graduate) AS alumni,
    count(*) FILTER (hit) / count(*) AS hit_rate,
    count(*) FILTER (hit) / (SELECT nullif(count(*), 0) FROM outcomes WHERE hit) AS hit_coverage
FROM (SELECT *, unnest(if(codes = [], ['NONE'], codes)) AS code FROM outcomes)
GROUP BY code"""

REVIEW_CONFLICTS = f"""
SELECT row_id, column_name, count(*) AS edit_count, list_sort(list(DISTINCT cell)) AS proposed,
    list_sort(list_distinct(list(nullif(reviewer, '')))) AS reviewers,
    last(cell ORDER BY edited_at, edit_id) AS latest_value
FROM {_EDITED_CELLS}
GROUP BY row_id, column_name
HAVING count(DISTINCT cell) > 1"""

REVIEW_CELL_HISTORY = f"""
WITH replayed AS (
    SELECT edit_id, column_name, row_id, coalesce(reviewer, '') AS reviewer,
        coalesce(lag(cell) OVER (PARTITION BY row_id, column_name ORDER BY edited_at, edit_id),
            CASE column_name {each("WHEN '{0}' THEN {0}", LOOKUP_CELLS, " ")} END) AS old_value,
        cell AS new_value, edited_at AS valid_from
    FROM {_EDITED_CELLS} JOIN {LEDGER} USING (row_id))
SELECT *, lead(valid_from) OVER (PARTITION BY row_id, column_name ORDER BY valid_from, edit_id)
    AS valid_to
FROM replayed
WHERE old_value <> new_value"""

OTHER_ACCOUNTS = f"""
SELECT asked.row_id, asked.email, count(DISTINCT other.email) AS other_addresses,
    arg_max(other.email, other.row_id) AS other_email, max(other.row_id) AS other_row_id
FROM (FROM {after_rules(REVIEWED)} WHERE 'PICK_ACCOUNT' IN codes) asked
LEFT JOIN (FROM {REVIEWED} WHERE email <> '' AND concat({NAME}) <> '') other
    ON {columns_equal("asked", "other", NAME)} AND asked.email <> other.email
GROUP BY asked.row_id, asked.email"""

UNMATCHED_LOOKUPS = f"""
WITH waiting AS (
    SELECT {PERSON} FROM {SIGNUPS} UNION SELECT {PERSON} FROM {LEDGER} WHERE batch_id <> ''),
owners AS (
    SELECT email, {each("{0} AS likely_{0}", NAME)} FROM waiting WHERE email <> ''
    QUALIFY count(*) OVER (PARTITION BY email) = 1)
SELECT lookup_id, {PERSON}, {each("likely_{0}", NAME)}
FROM (FROM {LATEST_LOOKUPS} found ANTI JOIN waiting USING ({PERSON}))
LEFT JOIN owners USING (email)"""

_IS_NUMBER = (
    r"regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
)

SPREADSHEET_HAZARDS = rf"""
SELECT row_id, column_name, CASE
    WHEN left(cell, 1) IN ('=', '+', '-', '@') AND length(cell) > 1 AND NOT {_IS_NUMBER}
        THEN 'formula'
    WHEN length(cell) > 32767 THEN 'too_long'
    WHEN {_IS_NUMBER} AND (regexp_matches(cell, '[ +eE]|^-?(0[0-9]|\.)|\.(.*0)?$|^-0$')
        OR length(regexp_replace(cell, '[-.]', '', 'g')) > 15) THEN 'digits'
    END AS hazard
FROM (UNPIVOT {LEDGER} ON COLUMNS(* EXCLUDE (row_id, number, processed, registered_at))
      INTO NAME column_name VALUE cell)
WHERE hazard IS NOT NULL"""

CONFLICTING_VALUES = f"""
WITH cells AS (
    UNPIVOT (FROM {EDITS} WHERE row_id IS NOT NULL) ON {LOOKUP_CELLS}
    INTO NAME column_name VALUE value)
SELECT row_id, column_name, value, count(*) OVER alike AS edit_count, edited_at, edit_id, reviewer,
    row_number() OVER (cell ORDER BY edited_at DESC, edit_id DESC) = 1 AS is_latest
FROM cells
WINDOW cell AS (PARTITION BY row_id, column_name),
    alike AS (PARTITION BY row_id, column_name, value)
QUALIFY count(DISTINCT value) OVER cell > 1
    AND row_number() OVER (alike ORDER BY edited_at DESC, edit_id DESC) = 1"""

RESENT_BATCHES = f"""
WITH carried AS (
    SELECT DISTINCT {IDENTITY}, batch_id,
        first_value(batch_id) OVER (PARTITION BY {IDENTITY} ORDER BY signup_id) AS first_batch_id
    FROM {SIGNUPS} WHERE batch_id <> '')
SELECT batch_id, first_batch_id, count(*) AS repeated,
    (sum(count(*)) OVER (PARTITION BY batch_id))::BIGINT AS identities
FROM carried GROUP BY batch_id, first_batch_id
QUALIFY batch_id <> first_batch_id"""

POLICY_CHANGE_PREVIEW = rf"""
WITH today AS (
    SELECT row_id, {ALUMNI_ADDRESS} AS warned, label, logged FROM {after_rules(REVIEWED)}),
lenient AS (
    SELECT row_id, regexp_full_match(email,
        '[A-Za-z-]+\.[A-Za-z-]+\.[wW][A-Za-z][0-9]{{2}}@([A-Za-z]+\.)*example\.edu') AS warned,
        label, logged
    FROM {after_rules(REVIEWED, lenient=True)})
SELECT row_id, t.warned AS current_alumni_email, l.warned AS proposed_alumni_email,
    t.label AS current_label, l.label AS proposed_label,
    t.logged AS current_actions, l.logged AS proposed_actions
FROM today t JOIN lenient l USING (row_id)
WHERE t <> l"""
