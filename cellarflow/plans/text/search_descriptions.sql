WITH phrase AS (
    SELECT term_id, idf / sqrt(sum(idf * idf) OVER ()) AS weight
    FROM tfidf_vocabulary WHERE term IN ('red', 'fruit', 'red fruit')
)
SELECT row_number() OVER (ORDER BY round(cosine, 9) DESC, review_id)::INTEGER AS rank_no, review_id, title, cosine
FROM (SELECT review_id, sum(tfidf * weight) AS cosine FROM tfidf_matrix JOIN phrase USING (term_id) GROUP BY ALL)
JOIN wine_reviews USING (review_id)
QUALIFY rank_no <= 10
