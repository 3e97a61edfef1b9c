SELECT * FROM (
    SELECT 'shop_price' AS series, 50 AS bins, price AS value FROM parse_shop_lines WHERE price < 200
    UNION ALL SELECT 'shop_abv', 30, abv FROM parse_shop_lines
    UNION ALL SELECT 'review_price', 50, price FROM wine_reviews WHERE price < 200
    UNION ALL SELECT 'review_points', 20, points FROM wine_reviews
)
WHERE isfinite(value)
