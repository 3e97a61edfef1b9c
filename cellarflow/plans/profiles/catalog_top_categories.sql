SELECT dataset, attribute,
       row_number() OVER (PARTITION BY dataset, attribute ORDER BY count(*) DESC, category)::INTEGER AS rank_no,
       category, count(*) AS n_rows
FROM (
    SELECT 'shop' AS dataset, 'color_simple' AS attribute, color_simple AS category FROM clean_shop_catalog
    UNION ALL SELECT 'shop', 'country_norm', country_norm FROM clean_shop_catalog
    UNION ALL SELECT 'review', 'country', country FROM wine_reviews
    UNION ALL SELECT 'review', 'variety', variety FROM wine_reviews
)
WHERE category IS NOT NULL
GROUP BY dataset, attribute, category
QUALIFY rank_no <= 10
