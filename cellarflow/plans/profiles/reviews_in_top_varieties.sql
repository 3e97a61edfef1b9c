SELECT review_id, title, variety, country, points, variety_rank
FROM wine_reviews
JOIN (
    SELECT variety, row_number() OVER (ORDER BY count(*) DESC, variety)::INTEGER AS variety_rank
    FROM wine_reviews WHERE variety IS NOT NULL GROUP BY variety
) USING (variety)
WHERE variety_rank <= 10
