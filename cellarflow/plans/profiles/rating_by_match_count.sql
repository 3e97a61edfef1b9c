SELECT matches::INTEGER AS n_matches, count(rating) AS n_rows, avg(rating) AS mean_rating,
       stddev_samp(rating) AS sd_rating, avg((rating >= 4)::INTEGER) AS liked_share
FROM range(5) AS counts(matches) LEFT JOIN training_match_flags ON similarity * 4 = matches
GROUP BY matches
