-- Per local day and keyword: hits, content of the latest hit, rank within the day.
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
), tagged AS (
    SELECT s.day, s.news_id, s.seq, s.pos, s.poll_ts, s.showtime, s.digest,
           arg_min(k.keyword, k.priority) AS target
    FROM stories s JOIN keywords k ON strpos(s.digest, k.keyword) > 0
    GROUP BY ALL
), hits AS (
    SELECT day, news_id, seq, pos, poll_ts,
           coalesce(
               CASE WHEN regexp_matches(showtime, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                    THEN try_strptime(showtime, '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR END,
               CASE WHEN regexp_matches(showtime, '^[0-9]{2}:[0-9]{2}:[0-9]{2}$')
                    THEN try_strptime(strftime(day, '%Y-%m-%d') || ' ' || showtime, '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR END,
               CAST(poll_ts AT TIME ZONE 'UTC' AS TIMESTAMP)
           ) AS event_utc,
           strftime(day, '%Y_%m_%d') || ' ' || coalesce(showtime, strftime(CAST(poll_ts AT TIME ZONE 'UTC' AS TIMESTAMP) + INTERVAL 8 HOUR, '%H:%M:%S')) AS datetime,
           replace(replace(digest, chr(10), ' '), chr(13), '') AS content,
           target
    FROM tagged
), summary AS (
    SELECT day, target, count(*) AS frequency,
           first(content ORDER BY event_utc DESC, seq DESC, pos DESC) AS latest_content
    FROM hits GROUP BY day, target
)
SELECT day, target, frequency, latest_content,
       CAST(row_number() OVER (PARTITION BY day ORDER BY frequency DESC, target) AS INTEGER) AS rank_in_day
FROM summary
