"""DuckDB SQL reference implementations of the `features` queries, used as test oracles."""

from pulseloom.schemas import FEATURES

VALUES = f"""(
    SELECT beat_id, label, unnest(range(54))::INT AS feature_no, unnest(vector) AS v,
        len(list_filter(vector, lambda x: isfinite(x))) = 54 AS complete
    FROM (SELECT beat_id, label, [{", ".join(FEATURES)}] AS vector FROM feature_history))"""

FEATURE_PROFILE_BY_LABEL = f"""
SELECT label, feature_no, count(x) AS finite_values, count(*) - count(x) AS missing_values,
    avg(x) AS mean, stddev_pop(x) AS std, min(x) AS minimum, max(x) AS maximum, median(x) AS median
FROM (SELECT *, if(isfinite(v), v, NULL) AS x FROM {VALUES}) GROUP BY label, feature_no"""

FEATURE_CORRELATION = f"""
WITH used AS (SELECT * FROM {VALUES} WHERE complete),
pairs AS (
    SELECT a::INT AS feature_a, unnest(range(a + 1, 54))::INT AS feature_b FROM range(54) t(a)),
measured AS (
    SELECT a.feature_no AS feature_a, b.feature_no AS feature_b,
        if(min(a.v) < max(a.v) AND min(b.v) < max(b.v), corr(a.v, b.v), NULL) AS correlation
    FROM used a JOIN used b ON a.beat_id = b.beat_id AND a.feature_no < b.feature_no GROUP BY ALL)
SELECT feature_a, feature_b, correlation, (SELECT count(DISTINCT beat_id) FROM used) AS rows_used
FROM pairs LEFT JOIN measured USING (feature_a, feature_b)"""

FEATURE_CLASS_SEPARATION = f"""
WITH used AS (
    SELECT *, avg(v) OVER (PARTITION BY feature_no) AS overall, avg(v) OVER own AS centre,
        min(v) OVER own < max(v) OVER own AS varies
    FROM {VALUES} JOIN label_codes USING (label) WHERE complete AND beat_class IS NOT NULL
    WINDOW own AS (PARTITION BY feature_no, beat_class)),
scores AS (
    SELECT feature_no, count(DISTINCT beat_class) AS k,
        CASE WHEN k > 1 AND bool_or(varies) THEN
            (sum((centre - overall) ** 2) / (k - 1)) / (sum((v - centre) ** 2) / (count(*) - k))
        END AS f_score
    FROM used GROUP BY feature_no)
SELECT feature_no::INT AS feature_no, f_score,
    (row_number() OVER (ORDER BY f_score DESC NULLS LAST, feature_no))::INT AS feature_rank
FROM range(54) t(feature_no) LEFT JOIN scores USING (feature_no)"""

FEATURE_OUTLIERS = f"""
WITH distances AS (
    SELECT *, abs(v - median(v) OVER own) AS distance FROM {VALUES}
    WHERE complete AND label IS NOT NULL WINDOW own AS (PARTITION BY label, feature_no)
    QUALIFY count(*) OVER own >= 20),
deviations AS (
    SELECT *, distance / nullif(median(distance) OVER (PARTITION BY label, feature_no), 0) AS far
    FROM distances)
SELECT beat_id, label, max(far) AS deviation,
    first(feature_no ORDER BY far DESC, feature_no) AS feature_no, count(*)::INT AS far_features
FROM deviations WHERE far > 30 GROUP BY beat_id, label"""
