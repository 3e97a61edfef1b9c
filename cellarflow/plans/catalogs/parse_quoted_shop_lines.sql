WITH pieces AS (
    SELECT line_no, unnest(fields) AS piece, generate_subscripts(fields, 1) AS place FROM shop_fields
),
quoted AS (
    SELECT *, length(piece) - length(replace(piece, '"', '')) AS n_quotes,
           sum(n_quotes) OVER (PARTITION BY line_no) % 2 = 1 AS malformed,
           (sum(n_quotes) OVER (PARTITION BY line_no ORDER BY place) - n_quotes) % 2 = 0 AS starts_outside
    FROM pieces
),
rejoined AS (
    SELECT line_no, malformed, field_no, string_agg(piece, ',' ORDER BY place) AS field
    FROM (SELECT *, count_if(starts_outside OR malformed) OVER (PARTITION BY line_no ORDER BY place) AS field_no
          FROM quoted)
    GROUP BY ALL
),
unquoted AS (
    SELECT line_no, coalesce(bool_or(malformed), false) AS malformed,
           list(CASE WHEN NOT malformed AND field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
                ORDER BY field_no) AS fields
    FROM shop_lines LEFT JOIN rejoined USING (line_no)
    GROUP BY line_no
)
SELECT line_no, nullif(fields[1], '') AS wine_name, nullif(fields[2], '') AS color_wine,
       numbers[1] AS price, nullif(fields[4], '') AS ml, numbers[2] AS avg_rating,
       coalesce(try_cast(trunc(numbers[3]) AS BIGINT), 0) AS n_ratings,
       nullif(fields[7], '') AS origin, numbers[4] AS abv, nullif(fields[9], '') AS rates, malformed
FROM (
    SELECT *,
           '^[\t-\r\x{85}\p{Z}]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\t-\r\x{85}\p{Z}]*$' AS shape,
           [translate(fields[3], '"$,', ''), fields[5], fields[6], fields[8]] AS texts,
           [CASE WHEN isfinite(x) THEN x END
            FOR x IN [try_cast(regexp_extract(t, shape, 1) AS DOUBLE) FOR t IN texts]] AS numbers
    FROM unquoted
)
