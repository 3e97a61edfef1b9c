WITH wines AS (
    SELECT * FROM clean_shop_catalog QUALIFY line_no = min(line_no) OVER (PARTITION BY wine_name)
),
liked AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, country_norm) AS n_country,
           count(*) OVER (PARTITION BY user_id, color_simple) AS n_color,
           count(*) OVER (PARTITION BY user_id, price_level) AS n_price,
           count(*) OVER (PARTITION BY user_id, abv_level) AS n_abv
    FROM (SELECT DISTINCT user_id, item_id FROM wine_ratings WHERE rating IN (4, 5)) JOIN wines ON wine_name = item_id
),
learned AS (
    SELECT user_id, first(country_norm ORDER BY n_country DESC, country_norm) AS persona_country,
           first(color_simple ORDER BY n_color DESC, color_simple) AS persona_color,
           first(price_level ORDER BY n_price DESC, price_level) AS persona_price,
           first(abv_level ORDER BY n_abv DESC, abv_level) AS persona_abv, count(*) AS n_liked
    FROM liked
    GROUP BY user_id
)
SELECT user_id, l.persona_country, l.persona_color, l.persona_price, l.persona_abv, coalesce(n_liked, 0) AS n_liked,
       CASE WHEN p.user_id IS NOT NULL THEN
           len(list_filter([l.persona_country = p.persona_country, l.persona_color = p.persona_color,
                            l.persona_price = p.persona_price, l.persona_abv = p.persona_abv], lambda x: x))::INTEGER
       END AS n_agree
FROM (SELECT user_id FROM wine_ratings UNION SELECT user_id FROM personas)
LEFT JOIN learned l USING (user_id)
LEFT JOIN personas p USING (user_id)
