SELECT *, score AS recommend_score
FROM ranked_reviews JOIN numbered_personas USING (persona) JOIN align_review_catalog USING (review_id)
WHERE rank_no <= 10
