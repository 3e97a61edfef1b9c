WITH wines AS (
    SELECT true AS in_shop, country_norm, color_simple, price_level, abv_level FROM clean_shop_catalog
    UNION ALL
    SELECT false, country_norm, color_simple, price_level, abv_level FROM align_review_catalog
),
shares AS (
    SELECT attribute, category, count(*) FILTER (in_shop) AS n_shop, count(*) FILTER (NOT in_shop) AS n_review,
           n_shop / (SELECT nullif(count(*), 0) FROM shop_lines) AS shop_share,
           n_review / (SELECT nullif(count(*), 0) FROM wine_reviews) AS review_share
    FROM (UNPIVOT wines ON COLUMNS(* EXCLUDE (in_shop)) INTO NAME attribute VALUE category)
    GROUP BY attribute, category
)
SELECT *, review_share / nullif(shop_share, 0) AS lift FROM shares
