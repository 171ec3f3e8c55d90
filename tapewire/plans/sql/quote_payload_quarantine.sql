-- Name lookups that gave no usable name, with the first reason that applies.
WITH quotes AS (
    SELECT DISTINCT ON (seq) seq, fetched_ts, key, status, body FROM quote_payloads
), checked AS (
    SELECT *, string_split(body, '="')[2] AS piece FROM quotes
)
SELECT seq, fetched_ts, key AS symbol, status,
    CASE WHEN status <> 200 THEN 'status'
         WHEN NOT contains(body, '="') THEN 'no_quote'
         WHEN NOT contains(piece, ',') THEN 'no_comma'
         ELSE 'name_length' END AS reason
FROM checked
WHERE NOT (status = 200 AND contains(body, '="') AND contains(piece, ',')
           AND length(string_split(piece, ',')[1]) BETWEEN 1 AND 9)
