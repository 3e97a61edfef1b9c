-- Every conversation's faults and cheapest repair, never in parts. Each state carries its whole best path.
-- A state is the initial of the last repaired role, or ^ before the first.
WITH RECURSIVE said AS (
    SELECT *, row_number() OVER in_order AS place, left(lag(role) OVER in_order, 1) || left(role, 1) AS initials
    FROM (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations)
    WHERE conv_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role, text)
),
diagnosed AS (
    SELECT *, CASE WHEN NOT regexp_matches(text, '[^\x20\x09-\x0D]') THEN 'blank'
                   WHEN place > min(place) OVER (PARTITION BY conv_id, role, text) THEN 'duplicate'
                   WHEN NOT regexp_matches(text, '[.!?][\x20\x09-\x0D]*\z') THEN 'truncated' ELSE '' END AS fault
    FROM said
),
insertions AS (
    SELECT state, repeat('I', n_inserts) AS letters, 3 * n_inserts AS cost,
           [{role: role, text: ''} FOR role IN if(state = 'u', ['assistant', 'user'], ['user', 'assistant'])][:n_inserts]
               AS turns,
           coalesce(left(turns[-1].role, 1), state) AS reached
    FROM unnest(['^', 's', 'u', 'a']) states(state), range(3) counts(n_inserts)
),
edits(letter, cost, role) AS (VALUES ('K', 0, NULL), ('R', 3, 'user'), ('R', 3, 'assistant'), ('D', 4, NULL)),
moves AS (
    SELECT conv_id, place, i.state,
           if(letter = 'D', reached, left(coalesce(e.role, d.role), 1)) AS target,
           i.cost + e.cost + if(letter <> 'D' AND fault = 'truncated', 3, 0) AS cost,
           letters || letter AS letters,
           i.turns || if(letter = 'D', [], [{role: coalesce(e.role, d.role), text: text}]) AS turns
    FROM diagnosed d, insertions i, edits e
    WHERE letter = 'D' OR (fault IN ('', 'truncated') AND reached || target IN ('^s', '^u', 'su', 'ua', 'au'))
),
paths(conv_id, place, state, best) AS (
    SELECT DISTINCT conv_id, 0::BIGINT, '^', {cost: 0::BIGINT, audit: '', turns: []::STRUCT(role TEXT, text TEXT)[]}
    FROM said
    UNION ALL
    SELECT m.conv_id, m.place, target,
           min({cost: best.cost + m.cost, audit: best.audit || letters, turns: best.turns || m.turns})
    FROM paths p JOIN moves m ON m.conv_id = p.conv_id AND m.place = p.place + 1 AND m.state = p.state
    GROUP BY ALL
),
counts AS (
    SELECT conv_id, max(place) AS place, coalesce(max(turn)::BIGINT - min(turn) + 1 - count(DISTINCT turn), 0) AS gaps,
           count(*) FILTER (fault = 'blank') AS blank,
           count(*) FILTER (fault = 'duplicate') AS duplicate,
           count(*) FILTER (fault = 'truncated') AS truncated,
           count(*) FILTER (initials NOT IN ('su', 'ua', 'au')) AS illegal
    FROM diagnosed GROUP BY conv_id
),
repairs AS (
    SELECT conv_id, min({cost: best.cost + i.cost, audit: best.audit || letters, turns: best.turns || i.turns}) AS best
    FROM paths JOIN counts USING (conv_id, place) JOIN insertions i USING (state)
    WHERE reached IN ('^', 'a') GROUP BY conv_id
)
SELECT conv_id, gaps, blank, duplicate, truncated, illegal, unnest(best) FROM counts JOIN repairs USING (conv_id)
