WITH reviews AS (
    SELECT review_id, variety, country, CASE WHEN isfinite(price) THEN price END AS price, points FROM wine_reviews
),
counted AS (
    SELECT *, count(country) OVER (PARTITION BY variety, country) AS n_country,
           count(price) OVER (PARTITION BY variety, price) AS n_price,
           count(points) OVER (PARTITION BY variety, points) AS n_points
    FROM reviews
),
modes AS (
    SELECT variety, first(country ORDER BY n_country DESC, country) AS country,
           first(price ORDER BY n_price DESC, price) AS price, first(points ORDER BY n_points DESC, points) AS points
    FROM counted
    GROUP BY variety
)
SELECT review_id, variety, coalesce(r.country, m.country) AS country, coalesce(r.price, m.price) AS price,
       coalesce(r.points, m.points) AS points,
       (r.country IS NULL AND m.country IS NOT NULL)::INTEGER + (r.price IS NULL AND m.price IS NOT NULL)::INTEGER
       + (r.points IS NULL AND m.points IS NOT NULL)::INTEGER AS n_filled
FROM reviews r LEFT JOIN modes m USING (variety)
