-- Per watched stock and day: the day's first-arrival stories whose digest holds its name.
WITH payload AS (
    SELECT DISTINCT ON (seq) seq, fetched_ts, key, body FROM news_payloads WHERE status = 200
), spans AS (
    SELECT seq, fetched_ts, key, regexp_extract(body, '(\{.*\})', 1) AS span FROM payload
), readable AS (
    SELECT * FROM spans
    WHERE span <> '' AND json_valid(span) AND json_type(span, '$.LivesList') = 'ARRAY'
), item AS (
    SELECT seq, fetched_ts, key, span, unnest(range(CAST(json_array_length(span, '$.LivesList') AS BIGINT))) AS pos
    FROM readable
), items AS (
    SELECT seq, CAST(pos AS INTEGER) AS pos, fetched_ts AS poll_ts,
           CAST(DATE '1970-01-01' + CAST(floor((epoch_us(fetched_ts) + 28800000000) / 86400000000) AS INTEGER) AS DATE) AS day,
           key AS list_id,
           json_extract_string(span, '$.LivesList[' || pos || '].id') AS news_id,
           json_extract_string(span, '$.LivesList[' || pos || '].showtime') AS showtime,
           json_extract_string(span, '$.LivesList[' || pos || '].digest') AS digest
    FROM item
), stories AS (
    SELECT * FROM items
    WHERE digest IS NOT NULL AND digest <> ''
    QUALIFY row_number() OVER (PARTITION BY day, news_id ORDER BY seq, pos) = 1
),
r_payload AS (
    SELECT DISTINCT ON (seq) seq, fetched_ts, body FROM rank_payloads WHERE status = 200
), r_readable AS (
    SELECT * FROM r_payload
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
), r_item AS (
    SELECT seq, fetched_ts, body, unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS pos FROM r_readable
), entries AS (
    SELECT seq, CAST(pos AS INTEGER) AS pos, fetched_ts AS poll_ts,
           CAST(DATE '1970-01-01' + CAST(floor((epoch_us(fetched_ts) + 28800000000) / 86400000000) AS INTEGER) AS DATE) AS day,
           json_extract_string(body, '$.data[' || pos || '].sc') AS sc,
           TRY_CAST(json_extract_string(body, '$.data[' || pos || '].rk') AS INTEGER) AS rk,
           coalesce(TRY_CAST(json_extract_string(body, '$.data[' || pos || '].mainForce') AS DOUBLE), 0.0) AS heat
    FROM r_item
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
), watchlist AS (
SELECT day, CAST(position AS INTEGER) AS position, code, name,
       CASE WHEN substr(code, 1, 1) = '6' THEN 'sh' || code
            WHEN substr(code, 1, 1) IN ('0', '3') THEN 'sz' || code
            WHEN substr(code, 1, 1) IN ('4', '8') THEN 'bj' || code
            ELSE code END AS symbol
FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY snapshot_ts, seq, pos) AS position FROM snapshots)
WHERE position <= 5
), watched AS (
    SELECT day, code, arg_min(name, position) AS name FROM watchlist GROUP BY day, code
)
SELECT w.day, w.code, w.name, count(s.seq) AS mentions,
       arg_min_null(s.news_id, (s.seq, s.pos)) FILTER (WHERE s.seq IS NOT NULL) AS first_news_id
FROM watched w LEFT JOIN stories s ON s.day = w.day AND strpos(s.digest, w.name) > 0
WHERE w.name <> '未知股票'
GROUP BY w.day, w.code, w.name
