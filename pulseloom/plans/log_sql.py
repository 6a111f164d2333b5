"""DuckDB SQL reference implementations of the `log` queries, used to verify results in tests."""


def decode_sql(relation: str, text: str) -> str:
    """Return SQL that parses the JSON expression `text` for each row of `relation`.

    Adds the columns `document`, `sent_at`, `label` and `ecg_signal`.
    """
    return f"""(
    SELECT *, document ->> '$.timestamp' AS sent_at, document ->> '$.label' AS label,
        CASE WHEN json_type(document, '$.ecg_signal') = 'ARRAY' AND len(list_filter(
                json_extract(document, '$.ecg_signal[*]'),
                lambda x: json_type(x) NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
                    AND x::VARCHAR NOT IN ('"NaN"', '"Infinity"', '"-Infinity"'))) = 0
            THEN json_extract_string(document, '$.ecg_signal[*]')::DOUBLE[] END AS ecg_signal
    FROM (SELECT *, CASE WHEN try(json_type({text})) = 'OBJECT' THEN {text} END AS document
          FROM {relation}))"""


MESSAGES = decode_sql("ecg_log", "try(decode(payload))")
TOPIC_MESSAGES = f"(SELECT * FROM {MESSAGES} WHERE topic = 'ecg-signals')"
LINES = decode_sql("archive_lines", "line_text")

FINITE = "len(list_filter(ecg_signal, lambda x: isfinite(x))) = len(ecg_signal)"
USABLE = f"coalesce(len(ecg_signal) >= 28 AND {FINITE}, false)"
REASON = f"""CASE WHEN ecg_signal IS NULL THEN 'no_signal'
    WHEN len(ecg_signal) < 28 THEN 'too_short' WHEN NOT {USABLE} THEN 'bad_sample' END"""
LOG_DAY = "make_timestamp(epoch_us(logged_at))::DATE"
SENT_US = r"""CASE WHEN sent_at NOT LIKE '0000%' AND regexp_full_match(
        sent_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
    THEN epoch_us(try_cast(sent_at AS TIMESTAMP)) END"""

PROGRESS = """
documents AS (
    SELECT *, CASE WHEN try(json_type(file_text)) = 'OBJECT' THEN file_text END AS document
    FROM offset_files),
topics AS (
    SELECT version_id, job, each.key AS topic, each.type AS kind, each.value AS offsets
    FROM documents, json_each(document) each),
named AS (
    SELECT version_id, job, topic, try_cast(each.key AS INT) AS partition_id,
        try_cast(each.value::VARCHAR AS BIGINT) AS next_offset,
        coalesce(regexp_full_match(each.key, '[0-9]+') AND each.type IN ('BIGINT', 'UBIGINT')
                 AND next_offset >= 0, false) AS valid
    FROM topics, json_each(offsets) each WHERE kind = 'OBJECT'),
versions AS (
    SELECT version_id, job, saved_at, document IS NOT NULL
        AND version_id NOT IN (SELECT version_id FROM topics WHERE kind != 'OBJECT')
        AND version_id NOT IN (SELECT version_id FROM named WHERE NOT valid) AS readable,
        row_number() OVER (ORDER BY saved_at, version_id) AS turn
    FROM documents),
entries AS (SELECT * FROM named JOIN versions USING (version_id, job) WHERE readable),
jobs(job) AS (VALUES ('raw'), ('features'), ('combined')),
positions AS (
    SELECT job, partition_id, max(next_offset) AS saved
    FROM entries SEMI JOIN jobs USING (job) WHERE topic = 'ecg-signals' GROUP BY ALL)"""


def with_position_sql(job: str) -> str:
    """Return SQL for the topic's decoded messages with the job's committed offset as `position`.

    The enclosing query must include the `PROGRESS` CTEs.
    """
    return f"""(SELECT *, coalesce(saved, 0) AS position FROM {TOPIC_MESSAGES}
        LEFT JOIN (SELECT * FROM positions WHERE job = '{job}') USING (partition_id))"""


PAYLOAD_DECODE = f"""
SELECT topic, partition_id, msg_offset, sent_at, label, ecg_signal FROM {MESSAGES}"""

SIGNAL_REJECTS = f"""
SELECT topic, partition_id, msg_offset, if(payload IS NULL, 'no_payload', {REASON}) AS reason,
    len(ecg_signal)::INT AS sample_count
FROM {MESSAGES} WHERE NOT {USABLE}"""

LOG_PARTITION_BOUNDS = """
SELECT topic, partition_id, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS end_offset,
    count(*) AS messages, count(*) - count(payload) AS null_payloads,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    arg_max(logged_at, msg_offset) AS last_logged_at
FROM ecg_log GROUP BY ALL"""

OFFSET_GAPS = """
SELECT topic, partition_id, previous + 1 AS gap_start, msg_offset - 1 AS gap_end,
    msg_offset - previous - 1 AS missing_offsets
FROM (SELECT *, lag(msg_offset) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset)
          AS previous FROM ecg_log)
WHERE msg_offset - previous > 1"""

MINUTE_RUN_LEDGER = """
WITH log AS (SELECT * FROM ecg_log WHERE topic = 'ecg-signals'),
runs AS (SELECT DISTINCT partition_id, date_trunc('minute', logged_at) + INTERVAL 1 MINUTE AS run_at
         FROM log),
ends AS (SELECT run_at, partition_id, max(msg_offset) + 1 AS end_offset
         FROM runs JOIN log USING (partition_id) WHERE logged_at < run_at GROUP BY ALL),
ranges AS (SELECT *, lag(end_offset, 1, 0) OVER (PARTITION BY partition_id ORDER BY run_at)
               AS start_offset FROM ends)
SELECT run_at, partition_id, start_offset, end_offset, count(*) AS messages
FROM ranges JOIN log USING (partition_id)
WHERE msg_offset >= start_offset AND msg_offset < end_offset GROUP BY ALL"""

LATE_MESSAGES = f"""
SELECT partition_id, msg_offset, epoch_us(logged_at) - sent_us AS delay_us,
    max(sent_us) OVER (PARTITION BY partition_id ORDER BY msg_offset) - sent_us AS behind_us
FROM (SELECT *, {SENT_US} AS sent_us FROM {TOPIC_MESSAGES})
QUALIFY delay_us > 60000000"""

PAYLOAD_FIELD_DRIFT = f"""
SELECT log_day, field_name, json_type, count(*) AS messages,
    (field_name, json_type) IN (('timestamp', 'string'), ('label', 'string'),
                                ('ecg_signal', 'array')) AS declared
FROM (SELECT {LOG_DAY} AS log_day, each.key AS field_name,
          CASE WHEN each.type = 'VARCHAR' THEN 'string'
               WHEN each.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
               ELSE lower(each.type) END AS json_type
      FROM {TOPIC_MESSAGES}, json_each(document) each)
GROUP BY log_day, field_name, json_type"""

REPLAYED_SIGNALS = f"""
SELECT first(partition_id ORDER BY logged_at, partition_id, msg_offset) AS partition_id,
    first(msg_offset ORDER BY logged_at, partition_id, msg_offset) AS msg_offset,
    count(*) AS messages, count(DISTINCT sent_at) AS distinct_times,
    count(DISTINCT label) AS distinct_labels, max(logged_at) AS last_logged_at
FROM {TOPIC_MESSAGES} WHERE {USABLE} GROUP BY ecg_signal HAVING count(*) > 1"""

PROGRESS_DECODE = f"""
WITH {PROGRESS} SELECT version_id, job, topic, partition_id, next_offset FROM entries"""

PROGRESS_FAULTS = f"""
WITH {PROGRESS},
known AS (
    SELECT v.version_id, topic, partition_id, max(next_offset) AS reached
    FROM versions v JOIN entries e ON e.job = v.job AND e.turn < v.turn GROUP BY ALL),
compared AS (
    SELECT version_id, next_offset, reached
    FROM entries FULL JOIN known USING (version_id, topic, partition_id))
SELECT version_id, job, readable,
    if(readable, count(next_offset), NULL) AS entries,
    if(readable, count(*) FILTER (next_offset < reached), NULL) AS rewound,
    if(readable, count(reached) FILTER (next_offset IS NULL), NULL) AS forgotten
FROM versions LEFT JOIN compared USING (version_id) GROUP BY version_id, job, readable"""

CONSUMER_LAG = f"""
WITH {PROGRESS}
SELECT job, partition_id, saved_offset, count(*) FILTER (pending) AS pending_messages,
    coalesce(sum(octet_length(payload)) FILTER (pending), 0)::BIGINT AS pending_bytes,
    min(logged_at) FILTER (pending) AS oldest_pending_at,
    greatest(min(msg_offset) - saved_offset, 0) AS expired_offsets
FROM (SELECT *, coalesce(saved, 0) AS saved_offset, msg_offset >= saved_offset AS pending
      FROM (SELECT *, unnest(['raw', 'features', 'combined']) AS job
            FROM ecg_log WHERE topic = 'ecg-signals')
      LEFT JOIN positions USING (job, partition_id))
GROUP BY job, partition_id, saved_offset"""

ARCHIVE_RECONCILE = f"""
WITH {PROGRESS},
logged AS (
    SELECT sent_at, label, ecg_signal, count(*) AS log_copies, min(partition_id) AS first_partition,
        first(msg_offset ORDER BY partition_id, msg_offset) AS first_offset
    FROM {with_position_sql("raw")}
    WHERE msg_offset < position AND NOT (sent_at IS NULL AND label IS NULL AND ecg_signal IS NULL)
    GROUP BY sent_at, label, ecg_signal),
archived AS (SELECT sent_at, label, ecg_signal, count(*) AS lines FROM {LINES} GROUP BY ALL)
SELECT first_partition AS partition_id, first_offset AS msg_offset, l.sent_at, log_copies,
    coalesce(lines, 0) AS archive_copies,
    if(archive_copies < log_copies, 'lost', 'repeated') AS status
FROM logged l LEFT JOIN archived a ON l.sent_at IS NOT DISTINCT FROM a.sent_at
    AND l.label IS NOT DISTINCT FROM a.label AND l.ecg_signal IS NOT DISTINCT FROM a.ecg_signal
WHERE archive_copies != log_copies"""
