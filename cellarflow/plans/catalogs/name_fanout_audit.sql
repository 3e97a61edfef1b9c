SELECT wine_name, coalesce(listed, 0) AS n_listings, coalesce(profiles, 0) AS n_profiles,
       coalesce(rated, 0) AS n_rating_rows, coalesce(rated, 0) * coalesce(listed, 1) AS n_training_rows,
       CASE WHEN listed IS NULL THEN 'unlisted' WHEN rated IS NULL THEN 'unrated'
            WHEN listed > 1 THEN 'multiplied' ELSE 'ok' END AS status
FROM (
    SELECT wine_name, count(*) AS listed,
           count(DISTINCT (country_norm, color_simple, price_level, abv_level)) AS profiles
    FROM clean_shop_catalog GROUP BY ALL
)
FULL JOIN (SELECT item_id AS wine_name, count(*) AS rated FROM wine_ratings GROUP BY ALL) USING (wine_name)
WHERE wine_name IS NOT NULL
