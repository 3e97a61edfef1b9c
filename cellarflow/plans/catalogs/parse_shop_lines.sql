SELECT line_no, nullif(fields[1], '') AS wine_name, nullif(fields[2], '') AS color_wine,
       numbers[1] AS price, nullif(fields[4], '') AS ml, numbers[2] AS avg_rating,
       coalesce(try_cast(trunc(numbers[3]) AS BIGINT), 0) AS n_ratings,
       nullif(fields[7], '') AS origin, numbers[4] AS abv, nullif(fields[9], '') AS rates
FROM (
    SELECT *,
           '^[\t-\r\x{85}\p{Z}]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\t-\r\x{85}\p{Z}]*$' AS shape,
           [translate(fields[3], '"$,', ''), fields[5], fields[6], fields[8]] AS texts,
           [CASE WHEN isfinite(x) THEN x END
            FOR x IN [try_cast(regexp_extract(t, shape, 1) AS DOUBLE) FOR t IN texts]] AS numbers
    FROM shop_fields
)
