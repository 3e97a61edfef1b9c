WITH ranges AS (SELECT series, bins, min(value) AS lo, max(value) AS hi FROM charted_values GROUP BY ALL),
counts AS (
    SELECT series, count(*) AS n,
           CASE WHEN hi = lo THEN 1 ELSE least(floor((value - lo) * bins / (hi - lo) + 1e-9) + 1, bins) END AS bin
    FROM charted_values JOIN ranges USING (series, bins)
    GROUP BY ALL
)
SELECT series, bin::INTEGER AS bin_no, lo + (bin - 1) * (hi - lo) / bins AS bin_low,
       lo + bin * (hi - lo) / bins AS bin_high, coalesce(n, 0) AS n_rows
FROM (SELECT *, unnest(generate_series(1, bins)) AS bin FROM ranges)
LEFT JOIN counts USING (series, bin)
