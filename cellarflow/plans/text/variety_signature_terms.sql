SELECT variety, row_number() OVER (PARTITION BY variety ORDER BY round(mean_tfidf, 9) DESC, term)::INTEGER AS rank_no,
       term, mean_tfidf, n_reviews
FROM (
    SELECT variety, term, sum(tfidf) / min(size) AS mean_tfidf, count(*) AS n_reviews
    FROM (SELECT review_id, variety, count(*) OVER (PARTITION BY variety) AS size FROM wine_reviews)
    JOIN tfidf_matrix USING (review_id)
    JOIN tfidf_vocabulary USING (term_id)
    WHERE variety IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank_no <= 10
