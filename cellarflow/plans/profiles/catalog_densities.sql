WITH ranges AS (
    SELECT series, min(value) AS lo, max(value) AS hi, stddev_samp(value) * pow(count(*), -0.2) AS bandwidth
    FROM charted_values WHERE series <> 'review_points' GROUP BY series HAVING hi > lo
),
grid AS (
    SELECT series, bandwidth, point::INTEGER AS point_no, lo + (point - 1) * (hi - lo) / 199 AS x
    FROM ranges, range(1, 201) AS points(point)
),
curves AS (
    SELECT series, point_no, x, avg(exp(-pow((x - value) / bandwidth, 2) / 2) / bandwidth) / sqrt(2 * pi()) AS density,
           bandwidth
    FROM grid JOIN charted_values USING (series)
    GROUP BY ALL
)
SELECT * REPLACE (CASE WHEN density < 1e-12 THEN 0 ELSE density END AS density) FROM curves
