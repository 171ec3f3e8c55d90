-- Per report run, the ranking day its board uses.
WITH payload AS (
    SELECT DISTINCT ON (seq) seq, fetched_ts, body FROM rank_payloads WHERE status = 200
), readable AS (
    SELECT * FROM payload
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
), item AS (
    SELECT seq, fetched_ts, body, unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS pos FROM readable
), entries AS (
    SELECT seq, CAST(pos AS INTEGER) AS pos, fetched_ts AS poll_ts,
           CAST(DATE '1970-01-01' + CAST(floor((epoch_us(fetched_ts) + 28800000000) / 86400000000) AS INTEGER) AS DATE) AS day,
           json_extract_string(body, '$.data[' || pos || '].sc') AS sc,
           TRY_CAST(json_extract_string(body, '$.data[' || pos || '].rk') AS INTEGER) AS rk,
           coalesce(TRY_CAST(json_extract_string(body, '$.data[' || pos || '].mainForce') AS DOUBLE), 0.0) AS heat
    FROM item
), quotes AS (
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
), cleaned AS (
    SELECT *, trim(replace(replace(sc, 'SZ', ''), 'SH', ''), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS code FROM entries WHERE sc IS NOT NULL
), snapshots AS (
    SELECT c.day, date_trunc('second', c.poll_ts) AS snapshot_ts, c.poll_ts, c.seq, c.pos, c.rk AS rank, c.code,
           CASE WHEN substr(c.code, 1, 1) IN ('6', '0', '3', '4', '8') AND n.name IS NOT NULL THEN n.name
                ELSE '未知股票' END AS name,
           c.heat
    FROM cleaned c LEFT JOIN names n ON n.code = c.code
    WHERE regexp_matches(c.code, '^[0-9]{6}$')
)
SELECT r.run_id, r.report_date,
       CASE WHEN EXISTS (SELECT 1 FROM snapshots s WHERE s.day = r.report_date AND s.poll_ts <= r.as_of_ts) THEN r.report_date
            WHEN EXISTS (SELECT 1 FROM snapshots s WHERE s.day = r.report_date - 1 AND s.poll_ts <= r.as_of_ts) THEN CAST(r.report_date - 1 AS DATE)
       END AS board_day
FROM report_runs r
