-- Hits whose latest version has another text.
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
), hits AS (
    SELECT s.day, s.news_id, s.seq, s.pos, s.poll_ts, s.digest, arg_min(k.keyword, k.priority) AS target
    FROM stories s JOIN keywords k ON contains(s.digest, k.keyword)
    WHERE s.news_id IS NOT NULL GROUP BY ALL
), versions AS (
    SELECT news_id, seq, pos, poll_ts, digest FROM items
    WHERE news_id IS NOT NULL AND digest <> ''
), latest AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY news_id ORDER BY poll_ts DESC, seq DESC, pos DESC) = 1
)
SELECT h.day, h.news_id, h.target, h.digest AS old_digest, l.digest AS new_digest, l.poll_ts AS new_poll_ts,
       (SELECT arg_min(k.keyword, k.priority) FROM keywords k WHERE contains(l.digest, k.keyword)) AS new_target
FROM hits h JOIN latest l USING (news_id)
WHERE (l.poll_ts, l.seq, l.pos) > (h.poll_ts, h.seq, h.pos) AND l.digest <> h.digest
