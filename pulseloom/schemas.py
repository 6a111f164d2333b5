"""Constants and explicit schemas shared by all jobs. Schemas are never inferred from data."""

TOPIC = "ecg-signals"
JOBS = ("raw", "features", "combined")

SEGMENT_SAMPLES = 200

# Column feature_(9 * b + s) holds STATISTICS[s] of BANDS[b].
BANDS = ("detail_6", "detail_5", "detail_4", "detail_3", "detail_2", "teager")
STATISTICS = (
    "mean",
    "std",
    "maximum",
    "minimum",
    "median",
    "energy",
    "entropy",
    "skewness",
    "kurtosis",
)
FEATURES = tuple(f"feature_{i}" for i in range(len(BANDS) * len(STATISTICS)))
FEATURE_FIELDS_DDL = ", ".join(f"{name} double" for name in FEATURES)

# The producer's event time is named `timestamp` in payloads, the archive and the feature table.
# Everywhere else it is `sent_at`, because it is a free-form string rather than a Spark timestamp.
RECORD_HEADER_SCHEMA = "timestamp string, label string"
RECORD_SCHEMA = f"{RECORD_HEADER_SCHEMA}, ecg_signal array<double>"
FEATURE_TABLE_SCHEMA = f"{RECORD_HEADER_SCHEMA}, {FEATURE_FIELDS_DDL}"
FEATURE_TABLE_WITH_OFFSETS_SCHEMA = (
    f"partition_id int, msg_offset bigint, {FEATURE_TABLE_SCHEMA}"
)

LOG_SCHEMA = "topic string, partition_id int, msg_offset bigint, logged_at timestamp, payload binary"
QUARANTINE_SCHEMA = (
    "topic string, partition_id int, msg_offset bigint, sent_at string, label string, "
    "reason string, sample_count int, payload binary"
)

TABLE_SCHEMAS = {
    "ecg_log": LOG_SCHEMA,
    "offset_files": "version_id bigint, job string, saved_at timestamp, file_text string",
    "archive_lines": "line_id bigint, file_name string, line_text string",
    "ecg_segments": "segment_id bigint, sent_at string, label string, ecg_signal array<double>",
    "feature_history": f"beat_id bigint, sent_at string, label string, {FEATURE_FIELDS_DDL}",
    "ecg_recordings": (
        "record_id bigint, rate_hz int, declared_samples bigint, started_at timestamp, "
        "remark string"
    ),
    "ecg_samples": "record_id bigint, sample_no bigint, lead1_mv double, lead2_mv double",
    "ecg_annotations": "annotation_id bigint, record_id bigint, peak_no bigint, label string",
    "label_codes": "label string, is_beat boolean, beat_class string, meaning string",
}
