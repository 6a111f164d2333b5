"""DuckDB SQL reference implementations of `segments` queries, used to verify results in tests."""

from pulseloom.plans.log_sql import FINITE, USABLE


def summary_statistics_sql(values: str, group_keys: str, also: str = "") -> str:
    """Return SQL for the summary statistics of column `v` in `values`, grouped by `group_keys`.

    `also` holds extra expressions to select before the statistics and needs a trailing comma.
    """
    return f"""
SELECT {group_keys}, {also} avg(v) AS mean,
    if(min(v) = max(v), 0, sqrt(avg((v - centre) ** 2))) AS std,
    max(v) AS maximum, min(v) AS minimum, median(v) AS median, sum(v * v) AS energy,
    sum(CASE WHEN v != 0 THEN -abs(v) / mass * ln(abs(v) / mass) END) AS entropy,
    if(min(v) = max(v), NULL, avg((v - centre) ** 3) / avg((v - centre) ** 2) ** 1.5) AS skewness,
    if(min(v) = max(v), NULL, avg((v - centre) ** 4) / avg((v - centre) ** 2) ** 2 - 3) AS kurtosis
FROM (SELECT *, avg(v) OVER whole AS centre, sum(abs(v)) OVER whole AS mass
      FROM ({values}) WINDOW whole AS (PARTITION BY {group_keys}))
GROUP BY {group_keys}"""


SIGNAL_STATS = summary_statistics_sql(
    f"SELECT segment_id, unnest(ecg_signal) AS v FROM ecg_segments WHERE {FINITE}",
    "segment_id",
)

TEAGER_ENERGY = f"""
SELECT segment_id,
    list_transform(range(2, len(x)), lambda i: x[i] * x[i] - x[i - 1] * x[i + 1]) AS teager
FROM (SELECT segment_id, list_resize(ecg_signal, greatest(len(ecg_signal), 100), 0) AS x
      FROM ecg_segments WHERE {USABLE})"""

SIGNAL_QUALITY = f"""
WITH usable AS (SELECT segment_id, ecg_signal AS x FROM ecg_segments WHERE {USABLE}),
samples AS (SELECT segment_id, unnest(x) AS v, generate_subscripts(x, 1) AS i FROM usable),
runs AS (
    SELECT segment_id, count(*) AS length
    FROM (SELECT *, i - row_number() OVER (PARTITION BY segment_id, v ORDER BY i) AS run
          FROM samples)
    GROUP BY segment_id, v, run)
SELECT segment_id, len(x)::INT AS sample_count, list_max(x) - list_min(x) AS amplitude,
    longest_run,
    len(list_filter(x, lambda v: v = list_max(x) OR v = list_min(x)))::INT AS at_extremes,
    list_max(x) = list_min(x) AS is_flat
FROM usable
JOIN (SELECT segment_id, max(length)::INT AS longest_run FROM runs GROUP BY ALL) USING (segment_id)
"""

LABEL_CONFLICTS = f"""
SELECT min(segment_id) AS segment_id, count(*) AS segments, count(DISTINCT label) AS labels,
    first(label ORDER BY uses DESC, segment_id DESC) AS usual_label,
    count(*) - max(uses) AS dissenting_segments
FROM (SELECT *, count(*) OVER (PARTITION BY ecg_signal, label) AS uses
      FROM ecg_segments WHERE label IS NOT NULL AND {USABLE})
GROUP BY ecg_signal HAVING labels > 1"""
