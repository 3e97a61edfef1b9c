WITH turns AS (
    SELECT DISTINCT conv_id, coalesce(turn, 9223372036854775807) AS turn,
           coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations
    WHERE conv_id IS NOT NULL
), prefixes AS (
    SELECT *, (row_number() OVER in_order - 1) // 1024 AS part,
           list((role, sha256(text))) OVER in_order AS prefix,
           lead(turn) OVER in_order IS NULL AS is_last,
           '<|im_start|>' || replace(regexp_replace(role, mark, escaped, 'g'), chr(10), ' ') || chr(10) AS opening,
           regexp_replace(text, mark, escaped, 'g') || '<|im_end|>' || chr(10) AS body
    FROM turns, (SELECT '<(\|im_(?:start|end)\|>)' AS mark, '<\\\1' AS escaped)
    WINDOW in_order AS (PARTITION BY conv_id ORDER BY turn, role, sha256(text))
), maximal AS (
    SELECT min(conv_id) AS conv_id, count(*) AS n_copies FROM prefixes GROUP BY prefix HAVING bool_and(is_last)
), placed AS (
    SELECT *, len(prefix) AS place,
           sum(length(opening || body)) OVER (PARTITION BY conv_id, part ORDER BY len(prefix)) AS turn_end
    FROM prefixes JOIN maximal USING (conv_id)
)
SELECT conv_id, min(place) - 1 AS first_turn, count(*)::INTEGER AS n_turns, n_copies,
       string_agg(opening || body, '' ORDER BY place) AS text,
       coalesce(string_agg(concat(turn_end - length(body), ':', turn_end), ',' ORDER BY place)
                FILTER (role = 'assistant'), '') AS trained_spans
FROM placed
GROUP BY conv_id, part, n_copies
