SELECT review_id, coalesce(sum(n_users) FILTER (round(score, 9) >= 0.5), 0)::BIGINT AS n_likely,
       sum(score * n_users) / sum(n_users) AS mean_score,
       coalesce(sum(n_users) FILTER (rank_no <= 10), 0)::BIGINT AS n_shown
FROM wine_reviews LEFT JOIN ranked_reviews USING (review_id)
GROUP BY review_id
