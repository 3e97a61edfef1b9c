SELECT rating_no, row_number() OVER (ORDER BY user_number NULLS LAST, rating_no) AS sort_no,
       user_number, user_id, item_id, rating
FROM (SELECT *, try_cast(regexp_extract(user_id, '[0-9]+') AS BIGINT) AS user_number FROM wine_ratings)
