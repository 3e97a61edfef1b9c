SELECT dataset, row_id, raw_text, arg_min(keyword, place) AS keyword,
       coalesce(arg_min(country, place), 'US') AS country_norm
FROM (
    SELECT 'shop' AS dataset, line_no AS row_id, origin AS raw_text FROM parse_shop_lines
    UNION ALL
    SELECT 'review', review_id, country FROM wine_reviews
)
LEFT JOIN place_keywords ON contains(lower(raw_text), lower(keyword))
GROUP BY ALL
