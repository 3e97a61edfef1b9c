SELECT variety,
       first(color_simple ORDER BY n_color DESC, color_simple) AS color_simple,
       first(abv_level ORDER BY n_level DESC, abv_level) AS abv_level,
       count(*) AS n_listings
FROM (
    SELECT *, count(*) OVER (PARTITION BY variety, color_simple) AS n_color,
           count(*) OVER (PARTITION BY variety, abv_level) AS n_level
    FROM clean_shop_catalog WHERE variety IS NOT NULL
)
GROUP BY variety
