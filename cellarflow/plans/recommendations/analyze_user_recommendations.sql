WITH wines AS (SELECT * FROM listed_reviews WHERE user_id = 'user_20')
SELECT *, coalesce(category = preferred, false) AS is_preferred
FROM (
    SELECT user_id, 'country_norm' AS attribute, country_norm AS category, count(*) AS n_recs,
           persona_country AS preferred
    FROM wines GROUP BY ALL
    UNION ALL
    SELECT user_id, 'color_simple', color_simple, count(*), persona_color FROM wines GROUP BY ALL
    UNION ALL
    SELECT user_id, 'price_level', level, count(*) FILTER (price_level = level), persona_price
    FROM wines, (VALUES ('low'), ('medium'), ('high')) AS levels(level) GROUP BY ALL
)
