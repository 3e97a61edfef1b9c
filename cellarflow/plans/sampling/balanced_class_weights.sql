SELECT *, sum(n_train) OVER () / (count(*) OVER () * n_train) AS weight
FROM (
    SELECT rating, count(*) AS n_rows, count(*) - round(count(*) / 5)::BIGINT AS n_train
    FROM training_match_flags GROUP BY rating
)
