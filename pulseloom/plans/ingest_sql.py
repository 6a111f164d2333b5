"""DuckDB SQL reference implementations of the `ingest` queries, used as test oracles."""

from pulseloom.plans.log_sql import (
    LINES,
    PROGRESS,
    TOPIC_MESSAGES,
    USABLE,
    with_position_sql,
)
from pulseloom.schemas import FEATURES

SENT_DAY = r"""CASE WHEN regexp_matches(sent_at, '^\d{4}-\d\d-\d\d') AND sent_at NOT LIKE '0000%'
    THEN try_cast(sent_at[:10] AS DATE) END"""

INGEST_RAW_ONLY = f"""
WITH {PROGRESS}
SELECT sent_at, label, ecg_signal FROM {with_position_sql("raw")} WHERE msg_offset >= position"""

INGEST_RESTART_AFTER_STOP = f"""
SELECT label, count(*) AS archived_rows, count(*) FILTER ({USABLE}) AS feature_rows,
    count(*) FILTER (NOT {USABLE}) AS rejected_rows
FROM {TOPIC_MESSAGES} GROUP BY label"""

INGEST_LOST_OFFSETS = f"""
WITH {PROGRESS},
partitions AS (
    SELECT partition_id, position AS saved_offset, min(msg_offset) AS lowest,
        max(msg_offset) + 1 AS reached, count(*) FILTER (msg_offset >= position) AS unread,
        greatest(lowest - position, position - reached, 0) AS fault_offsets
    FROM {with_position_sql("features")} GROUP BY partition_id, position)
SELECT partition_id, saved_offset,
    CASE WHEN saved_offset < lowest THEN 'expired' WHEN saved_offset > reached THEN 'ahead' END
        AS fault,
    fault_offsets, if(max(fault_offsets) OVER () > 0, 0, unread) AS strict_messages,
    unread - strict_messages AS tolerant_messages, greatest(saved_offset, reached) AS next_offset
FROM partitions"""

INGEST_LIVE_SERVICES = f"""
WITH {PROGRESS}
SELECT job, label,
    count(*) FILTER (job != 'features') AS archived_rows,
    count(*) FILTER (job != 'raw' AND {USABLE}) AS feature_rows,
    count(*) FILTER (job != 'raw' AND NOT {USABLE}) AS rejected_rows
FROM (SELECT *, unnest(['raw', 'features', 'combined']) AS job FROM {TOPIC_MESSAGES})
LEFT JOIN positions USING (job, partition_id)
WHERE msg_offset >= coalesce(saved, 0) GROUP BY job, label"""

PROGRESS_ADVANCE = f"""
WITH {PROGRESS},
ends AS (SELECT partition_id, max(msg_offset) + 1 AS reached
         FROM ecg_log WHERE topic = 'ecg-signals' GROUP BY ALL)
SELECT job, partition_id, coalesce(saved, 0) AS old_offset,
    greatest(old_offset, reached) AS next_offset
FROM (SELECT *, unnest(['raw', 'features', 'combined']) AS job FROM ends)
FULL JOIN positions USING (job, partition_id)"""

ARCHIVE_COMPACT = f"""
SELECT min(line_id) AS line_id, {SENT_DAY} AS sent_day, count(*) AS copies,
    sent_at, label, ecg_signal
FROM {LINES} WHERE NOT (sent_at IS NULL AND label IS NULL AND ecg_signal IS NULL)
GROUP BY sent_at, label, ecg_signal"""

FEATURE_TABLE_COMPACT = f"""
SELECT min(beat_id) AS beat_id, {SENT_DAY} AS sent_day, count(*) AS copies,
    sent_at, label, {", ".join(FEATURES)}
FROM feature_history GROUP BY sent_at, label, {", ".join(FEATURES)}"""
