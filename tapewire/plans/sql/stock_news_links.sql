-- Every story with every stock that its digest names, by trying all pairs.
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
), stocks AS (
    SELECT code, trim(name, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS name FROM names
), links AS (
    SELECT s.day, s.news_id, s.seq, s.pos, s.poll_ts, k.code, k.name,
           k.name <> '' AND contains(s.digest, k.name) AS by_name,
           regexp_matches(k.code, '^[0-9]{6}$') AND regexp_matches(s.digest, '(^|[^0-9])' || k.code || '($|[^0-9])') AS by_code
    FROM stories s, stocks k
    WHERE by_name OR by_code
)
SELECT day, news_id, seq, pos, poll_ts, code, name,
       CASE WHEN by_name AND by_code THEN 'both' WHEN by_name THEN 'name' ELSE 'code' END AS matched_by
FROM links
