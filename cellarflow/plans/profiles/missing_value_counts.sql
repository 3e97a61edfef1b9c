SELECT 'shop' AS dataset, 'price' AS attribute, count(*) AS n_rows,
       count(*) FILTER (isfinite(price::DOUBLE) IS NOT TRUE) AS n_missing FROM parse_shop_lines
UNION ALL
SELECT 'shop' AS dataset, 'abv' AS attribute, count(*) AS n_rows,
       count(*) FILTER (isfinite(abv::DOUBLE) IS NOT TRUE) AS n_missing FROM parse_shop_lines
UNION ALL
SELECT 'shop' AS dataset, 'avg_rating' AS attribute, count(*) AS n_rows,
       count(*) FILTER (isfinite(avg_rating::DOUBLE) IS NOT TRUE) AS n_missing FROM parse_shop_lines
UNION ALL
SELECT 'shop' AS dataset, 'n_ratings' AS attribute, count(*) AS n_rows,
       count(*) FILTER (isfinite(n_ratings::DOUBLE) IS NOT TRUE) AS n_missing FROM parse_shop_lines
UNION ALL
SELECT 'review' AS dataset, 'price' AS attribute, count(*) AS n_rows,
       count(*) FILTER (isfinite(price::DOUBLE) IS NOT TRUE) AS n_missing FROM wine_reviews
UNION ALL
SELECT 'review' AS dataset, 'points' AS attribute, count(*) AS n_rows,
       count(*) FILTER (isfinite(points::DOUBLE) IS NOT TRUE) AS n_missing FROM wine_reviews
