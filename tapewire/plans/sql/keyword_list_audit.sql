-- What each keyword matches and gets, and which earlier one takes most of its stories.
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
), keywords AS (
    SELECT row_number() OVER (ORDER BY line_no) AS priority, keyword
    FROM (SELECT line_no, trim(line, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS keyword FROM keyword_lines)
    WHERE keyword <> ''
), matched AS (
    SELECT k.priority, min(k.priority) OVER (PARTITION BY s.seq, s.pos) AS winner
    FROM stories s JOIN keywords k ON contains(s.digest, k.keyword)
), lost AS (
    SELECT priority, winner, count(*) AS n FROM matched WHERE winner < priority GROUP BY ALL
), takers AS (
    SELECT * FROM lost QUALIFY row_number() OVER (PARTITION BY priority ORDER BY n DESC, winner) = 1
), counts AS (
    SELECT priority, count(*) AS matched, count(*) FILTER (WHERE winner = priority) AS tagged FROM matched GROUP BY ALL
)
SELECT k.priority, k.keyword, coalesce(c.matched, 0) AS matched, coalesce(c.tagged, 0) AS tagged,
       t.winner AS taken_by, coalesce(t.n, 0) AS taken
FROM keywords k LEFT JOIN counts c USING (priority) LEFT JOIN takers t USING (priority)
