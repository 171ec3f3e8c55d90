-- First arrival of each story per local day, before tagging.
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
)
SELECT day, news_id, seq, pos, poll_ts, list_id, showtime, digest FROM stories
