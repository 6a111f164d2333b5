"""DuckDB SQL batch equivalents of `streams` queries, used to verify final results in tests."""

from pulseloom.plans.log_sql import MESSAGES, REASON, SENT_US, TOPIC_MESSAGES
from pulseloom.plans.recordings_sql import RECORDING_WINDOWS

STREAM_ARCHIVE_RESTART = f"SELECT sent_at, label, ecg_signal FROM {TOPIC_MESSAGES}"

STREAM_PARTITION_HEALTH = f"""
SELECT topic, partition_id, count(*) AS messages, max(msg_offset) + 1 AS next_offset,
    count(*) FILTER (reason = 'no_signal') AS no_signal,
    count(*) FILTER (reason = 'too_short') AS too_short,
    count(*) FILTER (reason = 'bad_sample') AS bad_sample,
    count(*) FILTER (reason IS NULL) AS usable
FROM (SELECT *, {REASON} AS reason FROM {MESSAGES}) GROUP BY topic, partition_id"""

STREAM_LABEL_MINUTE_COUNTS = f"""
SELECT date_trunc('minute', make_timestamptz({SENT_US})) AS minute_start, label,
    count(*) AS messages
FROM {TOPIC_MESSAGES} WHERE minute_start IS NOT NULL AND label IS NOT NULL GROUP BY ALL"""

STREAM_PARTITION_SESSIONS = """
WITH marked AS (
    SELECT *, epoch_us(logged_at) - epoch_us(lag(logged_at) OVER along) > 60000000 AS opens
    FROM ecg_log WHERE topic = 'ecg-signals'
    WINDOW along AS (PARTITION BY partition_id ORDER BY logged_at))
SELECT partition_id, min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at,
    count(*) AS messages
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY partition_id ORDER BY logged_at) AS spell
      FROM marked)
GROUP BY partition_id, spell"""

STREAM_RECORDING_WINDOWS = f"""
SELECT record_id, window_no, ecg_signal FROM ({RECORDING_WINDOWS}) WHERE sample_count = 200"""
