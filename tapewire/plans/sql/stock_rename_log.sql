-- Each code's first valid name and every later change of it, in seq order.
WITH quotes AS (
    SELECT DISTINCT ON (seq) seq, fetched_ts, key, status, body FROM quote_payloads
), checked AS (
    SELECT seq, fetched_ts, key AS symbol,
           CASE WHEN substr(key, 1, 2) IN ('sh', 'sz', 'bj') THEN substr(key, 3) ELSE key END AS code,
           string_split(body, '="')[2] AS piece
    FROM quotes
    WHERE status = 200 AND contains(body, '="')
), valid AS (
    SELECT seq, fetched_ts, symbol, code, string_split(piece, ',')[1] AS name
    FROM checked
    WHERE contains(piece, ',') AND length(string_split(piece, ',')[1]) BETWEEN 1 AND 9
), ordered AS (
    SELECT code, seq, fetched_ts, name, lag(name) OVER (PARTITION BY code ORDER BY seq) AS old_name,
           row_number() OVER (PARTITION BY code ORDER BY seq) AS n
    FROM valid
)
SELECT code, seq, fetched_ts AS changed_ts, old_name, name AS new_name
FROM ordered WHERE n = 1 OR old_name IS DISTINCT FROM name
