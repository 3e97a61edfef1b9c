SELECT *
FROM (
    SELECT item_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_raters, avg(rating) AS mean_rating,
           avg((rating >= 4)::INTEGER) AS liked_share
    FROM usable_ratings GROUP BY item_id
)
LEFT JOIN (
    SELECT wine_name AS item_id, line_no, avg_rating AS listed_rating
    FROM clean_shop_catalog QUALIFY line_no = min(line_no) OVER (PARTITION BY wine_name)
) USING (item_id)
