-- Each code's latest valid quoted name.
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
), names AS (
    SELECT code, arg_max(name, seq) AS name, arg_max(symbol, seq) AS symbol, max(seq) AS seq,
           arg_max(fetched_ts, seq) AS name_ts
    FROM valid GROUP BY code
)
SELECT * FROM names
