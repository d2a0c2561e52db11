"""Reference SQL (DuckDB dialect) stating what the queries in :mod:`dwell.plans.queries` return.

These are independent formulations used by the test-suite to check the
Spark plans: decoding uses DuckDB's own JSON functions instead of Spark's
parser, and sessions are numbered with ``lag`` and a running sum instead of
session windows.  Tables are expected as views named after them
(``visit_lines``, ``backfill_lines``, ``visit_messages``, ``summary_store``).
Timestamps come out as TIMESTAMPTZ; integer sums are cast to BIGINT.
"""

from __future__ import annotations

# Validity patterns for DuckDB's full-match regular expressions.
_UUID = r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
_INSTANT = r"\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})"
_NUMBER = r"-?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
_NUMERIC_TYPES = "('BIGINT','UBIGINT','DOUBLE','HUGEINT')"


def _ts(us: str) -> str:
    """Epoch microseconds to TIMESTAMPTZ, exactly."""
    return f"(TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds({us}))"


def _decoded_ctes(source: str) -> str:
    """CTEs ending in ``decoded``: every line of ``source`` with its reason and message."""
    return f"""
src AS (
  SELECT line_id, file_name, line_no, received_at, value,
         coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT'
                       AND NOT regexp_matches(value, '[:\\[,]\\s*-?(NaN|Infinity)\\s*[,}}\\]]') END, false) AS is_obj
  FROM {source}
),
env AS (
  SELECT *,
    CASE WHEN is_obj THEN json_type(value, '$.messageType') END AS mt_type,
    CASE WHEN is_obj THEN json_extract_string(value, '$.messageType') END AS mt,
    CASE WHEN is_obj THEN json_type(value, '$.visit') END AS visit_type,
    CASE WHEN is_obj AND json_type(value, '$.visit') = 'OBJECT' THEN json_extract(value, '$.visit') END AS v
  FROM src
),
fld AS (
  SELECT *,
    json_type(v, '$.id') AS id_t, json_extract_string(v, '$.id') AS id_s,
    json_type(v, '$.userId') AS user_t, json_extract_string(v, '$.userId') AS user_s,
    json_type(v, '$.documentId') AS doc_t, json_extract_string(v, '$.documentId') AS doc_s,
    json_type(v, '$.createdAt') AS created_t, json_extract_string(v, '$.createdAt') AS created_s,
    json_type(v, '$.engagedTime') AS engaged_t, json_extract_string(v, '$.engagedTime') AS engaged_s,
    json_type(v, '$.completion') AS completion_t, json_extract_string(v, '$.completion') AS completion_s,
    json_type(v, '$.updatedAt') AS updated_t, json_extract_string(v, '$.updatedAt') AS updated_s
  FROM env
),
typed AS (
  SELECT *,
    coalesce(id_t = 'VARCHAR' AND regexp_full_match(id_s, '{_UUID}'), false) AS id_ok,
    coalesce(user_t = 'VARCHAR' AND regexp_full_match(user_s, '{_UUID}'), false) AS user_ok,
    coalesce(doc_t = 'VARCHAR' AND regexp_full_match(doc_s, '{_UUID}'), false) AS doc_ok,
    CASE WHEN created_t = 'VARCHAR' AND regexp_full_match(created_s, '{_INSTANT}')
         THEN try_cast(created_s AS TIMESTAMPTZ) END AS created_ts,
    CASE WHEN updated_t = 'VARCHAR' AND regexp_full_match(updated_s, '{_INSTANT}')
         THEN try_cast(updated_s AS TIMESTAMPTZ) END AS updated_ts,
    CASE WHEN engaged_t IN {_NUMERIC_TYPES}
           OR (engaged_t = 'VARCHAR' AND regexp_full_match(engaged_s, '{_NUMBER}'))
         THEN try_cast(engaged_s AS DOUBLE) END AS engaged_d,
    CASE WHEN completion_t = 'NULL' THEN 'NaN'::DOUBLE
         WHEN completion_t IN {_NUMERIC_TYPES}
           OR (completion_t = 'VARCHAR' AND regexp_full_match(completion_s, '{_NUMBER}'))
         THEN try_cast(completion_s AS DOUBLE) END AS completion_d
  FROM fld
),
checked AS (
  SELECT *,
    coalesce(engaged_d = floor(engaged_d) AND engaged_d BETWEEN -2147483648 AND 2147483647, false) AS engaged_ok,
    coalesce(completion_t = 'NULL' OR isfinite(completion_d), false) AS completion_ok
  FROM typed
),
reasoned AS (
  SELECT *, CASE
    WHEN NOT is_obj THEN 'malformed_json'
    WHEN mt_type IS NULL OR mt_type = 'NULL' THEN 'missing_message_type'
    WHEN mt_type <> 'VARCHAR' OR mt NOT IN ('VisitCreate', 'VisitUpdate') THEN 'invalid_message_type'
    WHEN visit_type IS DISTINCT FROM 'OBJECT' THEN 'missing_visit'
    WHEN NOT id_ok THEN 'invalid_field:id'
    WHEN mt = 'VisitCreate' AND NOT user_ok THEN 'invalid_field:userId'
    WHEN mt = 'VisitCreate' AND NOT doc_ok THEN 'invalid_field:documentId'
    WHEN mt = 'VisitCreate' AND created_ts IS NULL THEN 'invalid_field:createdAt'
    WHEN mt = 'VisitUpdate' AND NOT engaged_ok THEN 'invalid_field:engagedTime'
    WHEN mt = 'VisitUpdate' AND NOT completion_ok THEN 'invalid_field:completion'
    WHEN mt = 'VisitUpdate' AND updated_ts IS NULL THEN 'invalid_field:updatedAt'
  END AS reason
  FROM checked
),
decoded AS (
  SELECT line_id, file_name, line_no, received_at, value, reason,
    CASE WHEN reason IS NULL THEN mt END AS message_type,
    CASE WHEN reason IS NULL THEN lower(id_s) END AS visit_id,
    CASE WHEN reason IS NULL AND mt = 'VisitCreate' THEN lower(user_s) END AS user_id,
    CASE WHEN reason IS NULL AND mt = 'VisitCreate' THEN lower(doc_s) END AS document_id,
    CASE WHEN reason IS NULL AND mt = 'VisitCreate' THEN created_ts END AS created_at,
    CASE WHEN reason IS NULL AND mt = 'VisitUpdate' THEN CAST(engaged_d AS INTEGER) END AS engaged_seconds,
    CASE WHEN reason IS NULL AND mt = 'VisitUpdate' THEN completion_d END AS completion,
    CASE WHEN reason IS NULL AND mt = 'VisitUpdate' THEN updated_ts END AS updated_at
  FROM reasoned
),
messages AS (
  SELECT line_id AS arrival, line_id, received_at, message_type, visit_id, user_id, document_id,
         created_at, engaged_seconds, completion, updated_at
  FROM decoded WHERE reason IS NULL
)"""


# Feed rows: validation and typed messages with seq as arrival.
_FEED_CTES = f"""
feed_checked AS (
  SELECT *, CASE
    WHEN message_type IS NULL OR message_type NOT IN ('VisitCreate', 'VisitUpdate') THEN 'invalid_message_type'
    WHEN NOT coalesce(regexp_full_match(visit_id, '{_UUID}'), false) THEN 'invalid_field:visit_id'
    WHEN message_type = 'VisitCreate' AND NOT coalesce(regexp_full_match(user_id, '{_UUID}'), false)
      THEN 'invalid_field:user_id'
    WHEN message_type = 'VisitCreate' AND NOT coalesce(regexp_full_match(document_id, '{_UUID}'), false)
      THEN 'invalid_field:document_id'
    WHEN message_type = 'VisitCreate' AND created_at IS NULL THEN 'invalid_field:created_at'
    WHEN message_type = 'VisitUpdate' AND engaged_seconds IS NULL THEN 'invalid_field:engaged_seconds'
    WHEN message_type = 'VisitUpdate' AND updated_at IS NULL THEN 'invalid_field:updated_at'
  END AS reason
  FROM visit_messages
),
feed_messages AS (
  SELECT seq AS arrival, seq, received_at, message_type, lower(visit_id) AS visit_id,
    CASE WHEN message_type = 'VisitCreate' THEN lower(user_id) END AS user_id,
    CASE WHEN message_type = 'VisitCreate' THEN lower(document_id) END AS document_id,
    CASE WHEN message_type = 'VisitCreate' THEN created_at END AS created_at,
    CASE WHEN message_type = 'VisitUpdate' THEN engaged_seconds END AS engaged_seconds,
    CASE WHEN message_type = 'VisitUpdate' THEN coalesce(completion, 0.0) END AS completion,
    CASE WHEN message_type = 'VisitUpdate' THEN updated_at END AS updated_at
  FROM feed_checked WHERE reason IS NULL
)"""


def _session_ctes(messages: str) -> str:
    """CTEs from a message relation (with ``arrival``) to ``sessions``, ``states``, ``hours``."""
    return f"""
ev AS (
  SELECT *,
    CASE WHEN message_type = 'VisitCreate'
         THEN epoch_us(created_at) - (epoch_us(created_at) % 3600000000)
         ELSE epoch_us(updated_at) - (epoch_us(updated_at) % 1000) END AS ev_us
  FROM {messages}
),
flagged AS (
  SELECT *, CASE WHEN ev_us - lag(ev_us) OVER (PARTITION BY visit_id ORDER BY ev_us, arrival) > 3540000000
                 THEN 1 ELSE 0 END AS brk
  FROM ev
),
numbered AS (
  SELECT *, sum(brk) OVER (PARTITION BY visit_id ORDER BY ev_us, arrival ROWS UNBOUNDED PRECEDING) AS sid
  FROM flagged
),
labeled AS (
  SELECT n.*, min(ev_us) OVER (PARTITION BY visit_id, sid) AS start_us FROM numbered n
),
sessions AS (
  SELECT visit_id, sid, min(ev_us) AS start_us, max(ev_us) AS last_us,
    count(*) FILTER (WHERE message_type = 'VisitCreate') AS creates,
    count(*) FILTER (WHERE message_type = 'VisitUpdate') AS updates,
    max(engaged_seconds) FILTER (WHERE message_type = 'VisitUpdate') AS max_engaged_seconds
  FROM numbered GROUP BY visit_id, sid
),
fc AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY visit_id, sid ORDER BY arrival) AS rn
    FROM labeled WHERE message_type = 'VisitCreate') WHERE rn = 1
),
lu AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY visit_id, sid ORDER BY updated_at DESC, arrival DESC) AS rn
    FROM labeled WHERE message_type = 'VisitUpdate') WHERE rn = 1
),
states AS (
  SELECT fc.visit_id, fc.sid, fc.created_at, fc.user_id, fc.document_id,
    CAST(coalesce(lu.engaged_seconds, 0) AS BIGINT) AS engaged_seconds,
    CASE WHEN lu.completion IS NULL OR isnan(lu.completion) THEN 0
         ELSE CAST(trunc(greatest(least(lu.completion, 2147483647), -2147483648)) AS INTEGER) END AS completion,
    lu.visit_id IS NOT NULL AS has_update
  FROM fc LEFT JOIN lu ON fc.visit_id = lu.visit_id AND fc.sid = lu.sid
),
hours AS (
  SELECT *, epoch_us(created_at) - (epoch_us(created_at) % 3600000000) AS hour_us FROM states
),
totals AS (
  SELECT document_id, hour_us, count(*) AS visits, count(DISTINCT user_id) AS uniques,
    CAST(sum(engaged_seconds) AS BIGINT) AS engaged_seconds, CAST(sum(completion) AS BIGINT) AS completion
  FROM hours GROUP BY document_id, hour_us
),
summaries AS (
  SELECT document_id, {_ts('hour_us')} AS window_start, {_ts('hour_us + 3540000000')} AS window_end,
    visits, uniques, CAST(engaged_seconds AS DOUBLE) / 3600 AS engaged_hours, completion
  FROM totals
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


_LOG = _with(_decoded_ctes("visit_lines"), _session_ctes("messages"))
_BOTH_LOGS = _with(
    _decoded_ctes("(SELECT * FROM visit_lines UNION ALL SELECT * FROM backfill_lines)"), _session_ctes("messages")
)
_FEED = _with(_FEED_CTES, _session_ctes("feed_messages"))
_POOLED = _with(
    _decoded_ctes("visit_lines"),
    _FEED_CTES,
    """
pooled AS (
  SELECT {'source': 0, 'position': line_id} AS arrival, message_type, visit_id, user_id, document_id,
         created_at, engaged_seconds, completion, updated_at FROM messages
  UNION ALL
  SELECT {'source': 1, 'position': seq} AS arrival, message_type, visit_id, user_id, document_id,
         created_at, engaged_seconds, completion, updated_at FROM feed_messages
)""",
    _session_ctes("pooled"),
)

_SUMMARY_SELECT = (
    "SELECT document_id, window_start, window_end, visits, uniques, engaged_hours, completion FROM summaries"
)

READ_LINES = "SELECT line_id, file_name, line_no, value FROM visit_lines"

DECODED_MESSAGES = _LOG + (
    "SELECT line_id, message_type, visit_id, user_id, document_id, created_at, engaged_seconds, completion,"
    " updated_at FROM messages"
)
REJECTED_LINES = _LOG + "SELECT line_id, value, reason FROM decoded WHERE reason IS NOT NULL"
VISIT_CREATES = _LOG + (
    "SELECT line_id, visit_id, user_id, document_id, created_at FROM messages WHERE message_type = 'VisitCreate'"
)
VISIT_UPDATES = _LOG + (
    "SELECT line_id, visit_id, engaged_seconds, completion, updated_at FROM messages"
    " WHERE message_type = 'VisitUpdate'"
)
EVENT_TIMES = _LOG + f"SELECT line_id, message_type, visit_id, {_ts('ev_us')} AS event_time FROM ev"
VISIT_SESSIONS = _LOG + (
    f"SELECT visit_id, {_ts('start_us')} AS session_start, {_ts('last_us + 3540000000')} AS session_end,"
    " creates, updates FROM sessions"
)
FIRST_CREATE = _LOG + (
    f"SELECT visit_id, {_ts('start_us')} AS session_start, line_id, user_id, document_id, created_at FROM fc"
)
LATEST_UPDATE = _LOG + (
    f"SELECT visit_id, {_ts('start_us')} AS session_start, line_id, engaged_seconds, completion, updated_at FROM lu"
)
VISIT_STATES = _LOG + "SELECT visit_id, created_at, user_id, document_id, engaged_seconds, completion FROM states"
DOCUMENT_HOURS = _LOG + (
    f"SELECT visit_id, created_at, document_id, {_ts('hour_us')} AS window_start,"
    f" {_ts('hour_us + 3540000000')} AS window_end FROM hours"
)
DOCUMENT_SUMMARIES = _LOG + _SUMMARY_SELECT
DOCUMENT_VISITS = _LOG + "SELECT document_id, window_start, visits FROM summaries"
DOCUMENT_UNIQUES = _LOG + "SELECT document_id, window_start, uniques FROM summaries"
DOCUMENT_ENGAGED_HOURS = _LOG + "SELECT document_id, window_start, engaged_hours FROM summaries"
DOCUMENT_COMPLETIONS = _LOG + "SELECT document_id, window_start, completion FROM summaries"

# Engaged hours as exact text: round half away from zero at 18 places.
SUMMARY_LINES = _LOG + f"""
, txt AS (
  SELECT *, (abs(CAST(engaged_seconds AS HUGEINT)) * 1000000000000000000 + 1800) // 3600 AS q FROM totals
), parts AS (
  SELECT *, CAST(q // 1000000000000000000 AS VARCHAR) AS ip,
         rtrim(lpad(CAST(q % 1000000000000000000 AS VARCHAR), 18, '0'), '0') AS fp FROM txt
)
SELECT document_id || ',' || strftime({_ts('hour_us')} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') || ','
       || strftime({_ts('hour_us + 3540000000')} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') || ','
       || visits || ',' || uniques || ','
       || CASE WHEN engaged_seconds < 0 THEN '-' ELSE '' END || ip || CASE WHEN fp = '' THEN '' ELSE '.' || fp END
       || ',' || completion AS line
FROM parts
"""

ORPHAN_SESSIONS = _LOG + (
    f"SELECT visit_id, {_ts('start_us')} AS session_start, {_ts('last_us + 3540000000')} AS session_end,"
    " updates, max_engaged_seconds FROM sessions WHERE creates = 0"
)
DROPPED_UPDATES = _LOG + """
SELECT visit_id, count(*) FILTER (WHERE creates > 0) AS counted_sessions,
  count(*) FILTER (WHERE creates = 0) AS orphan_sessions,
  CAST(sum(updates) FILTER (WHERE creates = 0) AS BIGINT) AS lost_updates,
  max(max_engaged_seconds) FILTER (WHERE creates = 0) AS lost_max_engaged_seconds
FROM sessions GROUP BY visit_id
HAVING count(*) FILTER (WHERE creates > 0) > 0 AND count(*) FILTER (WHERE creates = 0) > 0
"""
SPLIT_VISIT_IDS = _LOG + f"""
SELECT visit_id, count(*) AS sessions, count(*) FILTER (WHERE creates > 0) AS sessions_with_create,
  {_ts('min(start_us)')} AS first_start, {_ts('max(start_us)')} AS last_start
FROM sessions GROUP BY visit_id HAVING count(*) >= 2
"""
CONFLICTING_CREATES = _LOG + f"""
SELECT c.visit_id, {_ts('c.start_us')} AS session_start, count(*) AS creates,
  count(DISTINCT lower(c.user_id)) AS users, count(DISTINCT lower(c.document_id)) AS documents,
  any_value(fc.user_id) AS kept_user_id, any_value(fc.document_id) AS kept_document_id
FROM labeled c JOIN fc ON c.visit_id = fc.visit_id AND c.sid = fc.sid
WHERE c.message_type = 'VisitCreate'
GROUP BY c.visit_id, c.start_us
HAVING count(DISTINCT lower(c.user_id)) >= 2 OR count(DISTINCT lower(c.document_id)) >= 2
"""
UPDATE_TIES = _LOG + f"""
SELECT u.visit_id, {_ts('u.start_us')} AS session_start, u.updated_at,
  count(DISTINCT (u.engaged_seconds, u.completion)) AS candidates,
  any_value(lu.engaged_seconds) AS kept_engaged_seconds, any_value(lu.completion) AS kept_completion
FROM labeled u JOIN lu ON u.visit_id = lu.visit_id AND u.sid = lu.sid AND u.updated_at = lu.updated_at
WHERE u.message_type = 'VisitUpdate'
GROUP BY u.visit_id, u.start_us, u.updated_at
HAVING count(DISTINCT (u.engaged_seconds, u.completion)) >= 2
"""
ENGAGED_TIME_REGRESSIONS = _LOG + f"""
SELECT visit_id, {_ts('start_us')} AS session_start, line_id, updated_at, previous_engaged_seconds, engaged_seconds
FROM (
  SELECT *, lag(engaged_seconds) OVER (PARTITION BY visit_id, sid ORDER BY updated_at, line_id)
            AS previous_engaged_seconds
  FROM labeled WHERE message_type = 'VisitUpdate')
WHERE engaged_seconds < previous_engaged_seconds
"""
UPDATES_BEFORE_CREATE = _LOG + f"""
SELECT u.visit_id, {_ts('u.start_us')} AS session_start, fc.created_at,
  min(u.updated_at) AS earliest_update_at, count(*) AS early_updates
FROM labeled u JOIN fc ON u.visit_id = fc.visit_id AND u.sid = fc.sid
WHERE u.message_type = 'VisitUpdate' AND u.updated_at < fc.created_at
GROUP BY u.visit_id, u.start_us, fc.created_at
"""
VISITS_WITHOUT_UPDATES = _LOG + f"""
SELECT document_id, {_ts('hour_us')} AS window_start, count(*) AS visits,
  count(*) FILTER (WHERE NOT has_update) AS without_update
FROM hours GROUP BY document_id, hour_us
"""

TOP_DOCUMENTS_PER_HOUR = _LOG + """
SELECT window_start, CAST(rank AS INTEGER) AS rank, document_id, visits, uniques FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY visits DESC, uniques DESC, document_id) AS rank
  FROM summaries) WHERE rank <= 10
"""
DOCUMENT_COMPLETION_RATE = _LOG + """
SELECT document_id, count(*) AS visits, count(*) FILTER (WHERE completion >= 1) AS completed,
  CAST(sum(completion) AS BIGINT) AS completion, CAST(sum(completion) AS DOUBLE) / count(*) AS completion_rate
FROM states GROUP BY document_id
"""
READER_ENGAGEMENT_TOTALS = _LOG + """
SELECT lower(user_id) AS user_id, count(*) AS visits, count(DISTINCT document_id) AS documents,
  CAST(sum(engaged_seconds) AS BIGINT) AS engaged_seconds, CAST(sum(completion) AS BIGINT) AS completion,
  min(created_at) AS first_visit_at, max(created_at) AS last_visit_at
FROM states GROUP BY lower(user_id)
"""
NEW_READERS_PER_DOCUMENT_HOUR = _LOG + f"""
, rh AS (SELECT DISTINCT document_id, lower(user_id) AS user_id, hour_us FROM hours),
firsts AS (SELECT *, min(hour_us) OVER (PARTITION BY document_id, user_id) AS first_us FROM rh)
SELECT document_id, {_ts('hour_us')} AS window_start, count(*) AS uniques,
  count(*) FILTER (WHERE hour_us = first_us) AS new_readers,
  count(*) - count(*) FILTER (WHERE hour_us = first_us) AS returning_readers
FROM firsts GROUP BY document_id, hour_us
"""
TRAILING_DAY_VISITS = _LOG + """
SELECT a.document_id, a.window_start, any_value(a.visits) AS visits, CAST(sum(b.visits) AS BIGINT) AS visits_24h
FROM summaries a JOIN summaries b ON a.document_id = b.document_id
  AND b.window_start > a.window_start - INTERVAL 24 HOUR AND b.window_start <= a.window_start
GROUP BY a.document_id, a.window_start
"""
VISIT_SPIKES = _LOG + """
, base AS (
  SELECT a.document_id, a.window_start, any_value(a.visits) AS visits,
    coalesce(sum(b.visits), 0) / 24.0 AS baseline
  FROM summaries a LEFT JOIN summaries b ON a.document_id = b.document_id
    AND b.window_start >= a.window_start - INTERVAL 24 HOUR AND b.window_start <= a.window_start - INTERVAL 1 HOUR
  GROUP BY a.document_id, a.window_start)
SELECT document_id, window_start, visits, CAST(baseline AS DOUBLE) AS baseline FROM base
WHERE visits >= 20 AND visits >= 3 * baseline
"""
ENGAGED_SECONDS_PERCENTILES = _LOG + """
, ranked AS (
  SELECT document_id, engaged_seconds,
    row_number() OVER (PARTITION BY document_id ORDER BY engaged_seconds) AS pos,
    count(*) OVER (PARTITION BY document_id) AS n
  FROM states)
SELECT document_id, any_value(n) AS visits,
  max(engaged_seconds) FILTER (WHERE pos = (n * 50 + 99) // 100) AS p50,
  max(engaged_seconds) FILTER (WHERE pos = (n * 90 + 99) // 100) AS p90,
  max(engaged_seconds) FILTER (WHERE pos = (n * 99 + 99) // 100) AS p99,
  max(engaged_seconds) AS max_seconds
FROM ranked GROUP BY document_id
"""
DOCUMENT_PEAK_HOUR = _LOG + """
SELECT document_id, arg_min(window_start, (-visits, window_start)) AS peak_hour, max(visits) AS peak_visits,
  arg_min(uniques, (-visits, window_start)) AS peak_uniques, CAST(sum(visits) AS BIGINT) AS total_visits
FROM summaries GROUP BY document_id
"""
REPEAT_READERS = _LOG + """
SELECT document_id, lower(user_id) AS user_id, count(*) AS visits, count(DISTINCT hour_us) AS hours,
  min(created_at) AS first_visit_at, max(created_at) AS last_visit_at,
  CAST(sum(engaged_seconds) AS BIGINT) AS engaged_seconds
FROM hours GROUP BY document_id, lower(user_id) HAVING count(*) >= 2
"""
HEAVY_READERS = _LOG + f"""
SELECT lower(user_id) AS user_id, {_ts('hour_us')} AS window_start, count(*) AS visits,
  count(DISTINCT document_id) AS documents, CAST(sum(engaged_seconds) AS BIGINT) AS engaged_seconds
FROM hours GROUP BY lower(user_id), hour_us HAVING count(*) >= 20
"""
SITE_HOURLY_TOTALS = _LOG + f"""
SELECT {_ts('hour_us')} AS window_start, count(DISTINCT document_id) AS documents, count(*) AS visits,
  count(DISTINCT lower(user_id)) AS uniques, CAST(sum(engaged_seconds) AS DOUBLE) / 3600 AS engaged_hours,
  CAST(sum(completion) AS BIGINT) AS completion
FROM hours GROUP BY hour_us
"""
DOCUMENT_DAILY_TOTALS = _LOG + """
SELECT document_id, CAST(CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS DATE) AS day, count(*) AS visits,
  count(DISTINCT lower(user_id)) AS uniques, count(DISTINCT hour_us) AS active_hours,
  CAST(sum(engaged_seconds) AS DOUBLE) / 3600 AS engaged_hours, CAST(sum(completion) AS BIGINT) AS completion
FROM hours GROUP BY document_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE)
"""
DOCUMENT_TOTALS = _LOG + f"""
SELECT document_id, count(*) AS visits, count(DISTINCT lower(user_id)) AS uniques,
  CAST(sum(engaged_seconds) AS DOUBLE) / 3600 AS engaged_hours, CAST(sum(completion) AS BIGINT) AS completion,
  {_ts('min(hour_us)')} AS first_hour, {_ts('max(hour_us)')} AS last_hour
FROM hours GROUP BY document_id
"""

REJECT_REASON_COUNTS = _LOG + """
SELECT reason, count(*) AS lines, count(DISTINCT file_name) AS files FROM decoded
WHERE reason IS NOT NULL GROUP BY reason
"""
REDELIVERED_LINES = """
SELECT value, count(*) AS copies, min(line_id) AS first_line_id, max(line_id) AS last_line_id,
  min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM visit_lines GROUP BY value HAVING count(*) >= 2
"""
FILE_INGEST_STATS = _LOG + """
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE message_type = 'VisitCreate') AS creates,
  count(*) FILTER (WHERE message_type = 'VisitUpdate') AS updates,
  count(*) FILTER (WHERE reason IS NOT NULL) AS rejected, max(line_no) AS max_line_no,
  min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM decoded GROUP BY file_name
"""
MESSAGE_TYPE_HOURLY_COUNTS = _LOG + f"""
SELECT {_ts('epoch_us(received_at) - epoch_us(received_at) % 3600000000')} AS received_hour,
  count(*) FILTER (WHERE message_type = 'VisitCreate') AS creates,
  count(*) FILTER (WHERE message_type = 'VisitUpdate') AS updates,
  count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
FROM decoded GROUP BY 1
"""
_LATENESS = """
, lat AS (
  SELECT *, CASE WHEN message_type = 'VisitCreate' THEN created_at ELSE updated_at END AS event_at,
    epoch_us(received_at) - epoch_us(CASE WHEN message_type = 'VisitCreate' THEN created_at ELSE updated_at END)
      AS d_us
  FROM messages)
"""
LATE_LINES = _LOG + _LATENESS + """
SELECT line_id, message_type, visit_id, event_at, received_at,
  CAST(floor(d_us / 1000000) AS BIGINT) AS lateness_seconds
FROM lat WHERE floor(d_us / 1000000) > 3600
"""
LATENESS_HISTOGRAM = _LOG + _LATENESS + """
SELECT CASE WHEN d_us < 0 THEN 'early' WHEN d_us < 60000000 THEN '0-1m' WHEN d_us < 600000000 THEN '1-10m'
            WHEN d_us < 3600000000 THEN '10-60m' WHEN d_us < 21600000000 THEN '1-6h'
            WHEN d_us < 86400000000 THEN '6-24h' ELSE '24h+' END AS band,
  count(*) FILTER (WHERE message_type = 'VisitCreate') AS creates,
  count(*) FILTER (WHERE message_type = 'VisitUpdate') AS updates
FROM lat GROUP BY 1
"""
OUT_OF_RANGE_METRICS = _LOG + """
SELECT line_id, visit_id, engaged_seconds, completion, CASE
    WHEN engaged_seconds < 0 THEN 'negative_seconds' WHEN isnan(completion) THEN 'completion_nan'
    WHEN completion < 0 THEN 'completion_below_0' WHEN completion > 1 THEN 'completion_above_1' END AS issue
FROM messages
WHERE message_type = 'VisitUpdate'
  AND (engaged_seconds < 0 OR isnan(completion) OR completion < 0 OR completion > 1)
"""

TYPED_FEED_VALIDATION = _with(_FEED_CTES) + (
    "SELECT seq, message_type, visit_id, reason FROM feed_checked WHERE reason IS NOT NULL"
)
DEDUPE_TYPED_FEED = """
SELECT seq, any_value(message_type) AS message_type, any_value(visit_id) AS visit_id,
  any_value(user_id) AS user_id, any_value(document_id) AS document_id, any_value(created_at) AS created_at,
  any_value(engaged_seconds) AS engaged_seconds, any_value(completion) AS completion,
  any_value(updated_at) AS updated_at, any_value(received_at) AS received_at
FROM visit_messages GROUP BY seq
"""
TYPED_FEED_SUMMARIES = _FEED + _SUMMARY_SELECT
COMBINED_SUMMARIES = _POOLED + _SUMMARY_SELECT

# Summaries and visit states over the log together with its backfill.
BACKFILLED_SUMMARIES = _BOTH_LOGS + _SUMMARY_SELECT
BACKFILLED_VISIT_STATES = _BOTH_LOGS + (
    "SELECT visit_id, created_at, user_id, document_id, engaged_seconds, completion FROM states"
)

STORE_RECONCILIATION = _BOTH_LOGS + """
, store AS (SELECT DISTINCT document_id, window_start, visits, uniques, engaged_hours, completion
            FROM summary_store)
SELECT coalesce(s.document_id, c.document_id) AS document_id, coalesce(s.window_start, c.window_start) AS window_start,
  CASE WHEN c.document_id IS NULL THEN 'store_only' WHEN s.document_id IS NULL THEN 'computed_only'
       WHEN s.visits = c.visits AND s.uniques = c.uniques AND s.completion = c.completion
        AND abs(s.engaged_hours - c.engaged_hours) <= 1e-9 * greatest(abs(s.engaged_hours), abs(c.engaged_hours))
       THEN 'match' ELSE 'differs' END AS status,
  s.visits AS store_visits, c.visits AS computed_visits, c.visits - s.visits AS visits_delta
FROM store s FULL OUTER JOIN summaries c ON s.document_id = c.document_id AND s.window_start = c.window_start
"""

COLLECTOR_QUIET_HOURS = f"""
WITH delivered AS (
  SELECT split_part(file_name, '/', 1) AS collector,
         epoch_us(received_at) - epoch_us(received_at) % 3600000000 AS hour_us, count(*) AS lines
  FROM visit_lines GROUP BY ALL),
bounds AS (SELECT min(hour_us) AS lo, max(hour_us) AS hi FROM delivered),
grid AS (
  SELECT c.collector, unnest(generate_series(b.lo, b.hi, 3600000000)) AS hour_us
  FROM (SELECT DISTINCT collector FROM delivered) c, bounds b),
hourly AS (
  SELECT g.collector, g.hour_us, CAST(coalesce(d.lines, 0) AS BIGINT) AS lines
  FROM grid g LEFT JOIN delivered d ON d.collector = g.collector AND d.hour_us = g.hour_us),
typical AS (SELECT hour_us, median(lines) AS typical_lines FROM hourly GROUP BY hour_us)
SELECT h.collector, {_ts('h.hour_us')} AS received_hour, h.lines, CAST(t.typical_lines AS DOUBLE) AS typical_lines
FROM hourly h JOIN typical t USING (hour_us)
WHERE h.lines < 0.25 * t.typical_lines
"""
VISIT_DURATION_DISTRIBUTION = _LOG + """
, d AS (
  SELECT fc.document_id, lu.visit_id IS NULL AS bare,
         epoch_us(lu.updated_at) - epoch_us(fc.created_at) AS d_us
  FROM fc LEFT JOIN lu ON fc.visit_id = lu.visit_id AND fc.sid = lu.sid)
SELECT document_id, CASE WHEN bare THEN 'no_update' WHEN d_us < 0 THEN 'before_create'
    WHEN d_us < 60000000 THEN '0-1m' WHEN d_us < 600000000 THEN '1-10m' WHEN d_us < 3600000000 THEN '10-60m'
    WHEN d_us < 21600000000 THEN '1-6h' ELSE '6h+' END AS band, count(*) AS visits
FROM d GROUP BY 1, 2
"""

UNIQUES_WITHOUT_HEAVY_READERS = _LOG + f"""
, rows AS (SELECT document_id, lower(user_id) AS user_id, hour_us FROM hours),
heavy AS (SELECT user_id, hour_us FROM rows GROUP BY user_id, hour_us HAVING count(*) >= 20)
SELECT r.document_id, {_ts('r.hour_us')} AS window_start, count(*) AS visits, count(DISTINCT r.user_id) AS uniques,
  count(*) FILTER (WHERE h.user_id IS NOT NULL) AS heavy_visits,
  count(DISTINCT r.user_id) FILTER (WHERE h.user_id IS NULL) AS adjusted_uniques
FROM rows r LEFT JOIN heavy h ON r.user_id = h.user_id AND r.hour_us = h.hour_us
GROUP BY r.document_id, r.hour_us
"""

PEAK_CONCURRENT_VISITS = _LOG + """
, v AS (
  SELECT fc.document_id, fc.created_at AS opened, greatest(fc.created_at, coalesce(lu.updated_at, fc.created_at)) AS closed
  FROM fc LEFT JOIN lu ON fc.visit_id = lu.visit_id AND fc.sid = lu.sid),
instants AS (SELECT DISTINCT document_id, opened AS instant FROM v),
levels AS (
  SELECT i.document_id, i.instant, count(*) AS n
  FROM instants i JOIN v ON v.document_id = i.document_id AND i.instant BETWEEN v.opened AND v.closed GROUP BY 1, 2),
peaks AS (
  SELECT document_id, n, instant FROM levels
  QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY n DESC, instant) = 1)
SELECT p.document_id, (SELECT count(*) FROM v WHERE v.document_id = p.document_id) AS visits,
  p.n AS peak_visits, p.instant AS peak_at
FROM peaks p
"""

READER_RETENTION = _LOG + """
, d AS (SELECT DISTINCT lower(user_id) AS reader, epoch_us(created_at) // 86400000000 AS day FROM states),
c AS (SELECT reader, min(day) AS first FROM d GROUP BY reader),
n AS (SELECT first, count(*) AS readers FROM c GROUP BY first)
SELECT DATE '1970-01-01' + first::INT AS cohort_day, (day - first)::INT AS day_offset, any_value(readers) AS readers,
  count(*) AS returned, count(*) / any_value(readers) AS retention
FROM d JOIN c USING (reader) JOIN n USING (first) GROUP BY first, day
"""

RELATED_DOCUMENTS = _LOG + f"""
, heavy AS (
  SELECT DISTINCT user_id FROM (
    SELECT lower(user_id) AS user_id, count(*) AS visits FROM states
    GROUP BY lower(user_id), date_trunc('hour', created_at AT TIME ZONE 'UTC') HAVING count(*) >= 20)
), reads AS (
  SELECT DISTINCT lower(user_id) AS user_id, document_id FROM states WHERE lower(user_id) NOT IN (SELECT user_id FROM heavy)
), readers AS (SELECT document_id, count(*) AS n FROM reads GROUP BY ALL
), pairs AS (
  SELECT a.document_id, b.document_id AS related_document_id, count(*) AS shared_readers
  FROM reads a JOIN reads b ON a.user_id = b.user_id AND a.document_id <> b.document_id GROUP BY ALL
), compared AS (
  SELECT p.*, shared_readers / (r.n + s.n - shared_readers) AS similarity
  FROM pairs p JOIN readers r USING (document_id) JOIN readers s ON s.document_id = related_document_id
)
SELECT document_id, CAST(row_number() OVER w AS INTEGER) AS rank, related_document_id, shared_readers, similarity
FROM compared
WINDOW w AS (PARTITION BY document_id ORDER BY similarity DESC, shared_readers DESC, related_document_id)
QUALIFY row_number() OVER w <= 10
"""

# Lines named by readers last seen before the cutoff: found by searching every text for every id.
LOG_WITHOUT_INACTIVE_READERS = _BOTH_LOGS + """
, readers AS (
  SELECT user_id, max(created_at) < TIMESTAMPTZ '2026-03-05 00:00:00+00' AS inactive
  FROM messages WHERE message_type = 'VisitCreate' GROUP BY user_id
), visits AS (
  SELECT visit_id, bool_and(inactive) AS inactive FROM messages JOIN readers USING (user_id) GROUP BY visit_id
), named AS (
  SELECT DISTINCT line_id FROM decoded JOIN readers ON inactive AND contains(lower(value), readers.user_id)
)
SELECT line_id, file_name, line_no, received_at, value FROM decoded
WHERE line_id NOT IN (SELECT line_id FROM named)
  AND line_id NOT IN (SELECT line_id FROM messages JOIN visits USING (visit_id) WHERE inactive AND message_type = 'VisitUpdate')
"""

MESSAGE_ARCHIVE = _BOTH_LOGS + """
SELECT message_type, visit_id, user_id, document_id, created_at, engaged_seconds, completion, updated_at, count(*) AS copies,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id, min(received_at) AS first_received_at
FROM messages GROUP BY ALL
"""

READING_SURVIVAL = _LOG + """
, followed AS (
  SELECT *, lead(creates) OVER (PARTITION BY visit_id ORDER BY start_us) AS following,
         (SELECT epoch_us(max(received_at)) FROM visit_lines) AS until_us
  FROM sessions
), lengths AS (
  SELECT s.document_id, greatest(s.engaged_seconds, 0) AS second, n.last_us + 3540000000 > until_us OR coalesce(following = 0, false) AS went_on
  FROM states s JOIN followed n ON n.visit_id = s.visit_id AND n.sid = s.sid
), ends AS (
  SELECT document_id, second, count(*) AS ended FROM lengths WHERE NOT went_on GROUP BY ALL
), risks AS (
  SELECT e.document_id, e.second, ended, count(*) AS at_risk
  FROM ends e JOIN lengths l ON l.document_id = e.document_id AND l.second >= e.second GROUP BY ALL
)
SELECT document_id, second, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY document_id ORDER BY second) AS share_reading
FROM risks
"""

TRENDING_DOCUMENTS = _LOG + """
, moments AS (SELECT DISTINCT window_start + INTERVAL 1 HOUR AS as_of FROM summaries
), scores AS (
  SELECT as_of, document_id, sum(visits * pow(0.5, (epoch_us(as_of) - epoch_us(window_start) - 3600000000) // 21600000000)) AS score
  FROM moments JOIN summaries ON window_start < as_of AND window_start >= as_of - INTERVAL 168 HOUR
  GROUP BY ALL
)
SELECT as_of, CAST(row_number() OVER w AS INTEGER) AS rank, document_id, score FROM scores
WINDOW w AS (PARTITION BY as_of ORDER BY score DESC, document_id)
QUALIFY row_number() OVER w <= 10
"""

COLLECTOR_CLOCK_SKEW = _LOG + """
, delays AS (
  SELECT split_part(file_name, '/', 1) AS collector, epoch_us(received_at) // 3600000000 AS hour,
         (epoch_us(received_at) - epoch_us(coalesce(created_at, updated_at))) / 1e6 AS delay
  FROM decoded WHERE reason IS NULL
), own AS (SELECT collector, hour, median(delay) AS delay FROM delays GROUP BY ALL
), others AS (
  SELECT o.collector, o.hour, median(d.delay) AS delay FROM own o JOIN delays d ON d.hour = o.hour AND d.collector <> o.collector GROUP BY ALL
), apart AS (SELECT collector, hour, own.delay - others.delay AS difference FROM own JOIN others USING (collector, hour)
), slopes AS (
  SELECT a.collector, median((b.difference - a.difference) / ((b.hour - a.hour) / 24)) AS slope
  FROM apart a JOIN apart b ON a.collector = b.collector AND b.hour > a.hour GROUP BY ALL
), offsets AS (SELECT collector, count(*) AS hours, median(difference) AS middle FROM apart GROUP BY ALL)
SELECT collector, count(*) AS messages, coalesce(any_value(hours), 0) AS hours,
       any_value(middle) AS offset_seconds, any_value(slope) AS drift_seconds_per_day
FROM delays LEFT JOIN offsets USING (collector) LEFT JOIN slopes USING (collector) GROUP BY collector
"""

READER_SITTINGS = _LOG + """
, visits AS (
  SELECT lower(s.user_id) AS user_id, s.created_at, greatest(s.created_at, lu.updated_at) AS ended, s.visit_id, s.document_id, s.engaged_seconds
  FROM states s LEFT JOIN lu ON lu.visit_id = s.visit_id AND lu.sid = s.sid
), breaks AS (
  SELECT *, coalesce(created_at > max(ended) OVER (PARTITION BY user_id ORDER BY created_at, visit_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     + INTERVAL 59 MINUTE, true) AS begins
  FROM visits
), sittings AS (
  SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY user_id ORDER BY created_at, visit_id ROWS UNBOUNDED PRECEDING) AS sitting FROM breaks
)
SELECT user_id, min(created_at) AS sitting_start, max(ended) AS sitting_end, count(*) AS visits, count(DISTINCT document_id) AS documents,
       CAST(sum(engaged_seconds) AS BIGINT) AS engaged_seconds, first(document_id ORDER BY created_at, visit_id) AS entry_document_id,
       last(document_id ORDER BY created_at, visit_id) AS exit_document_id
FROM sittings GROUP BY user_id, sitting
"""
