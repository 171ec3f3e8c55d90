-- One row per stock verdict of each request's latest answer.
WITH latest AS (
    SELECT * FROM model_responses
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY answered_ts DESC, body DESC NULLS LAST) = 1
), content AS (
    SELECT request_id, report_date,
           CASE WHEN status = 200 AND json_valid(body) AND json_type(body, '$.choices[0].message.content') = 'VARCHAR'
                THEN trim(replace(replace(json_extract_string(body, '$.choices[0].message.content'), '```json', ''), '```', ''), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))
           END AS doc
    FROM latest
), ok AS (
    SELECT request_id, report_date, doc FROM content WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'
), stock AS (
    SELECT request_id, report_date, doc,
           unnest(range(CAST(coalesce(CASE WHEN json_type(doc, '$.stocks') = 'ARRAY' THEN json_array_length(doc, '$.stocks') END, 0) AS BIGINT))) AS pos
    FROM ok
), verdicts AS (
    SELECT request_id, report_date, CAST(pos AS INTEGER) AS pos,
           json_extract_string(doc, '$.stocks[' || pos || '].name') AS name,
           json_extract_string(doc, '$.stocks[' || pos || '].code') AS code,
           CASE json_extract_string(doc, '$.stocks[' || pos || '].sentiment')
                WHEN 'bullish' THEN 'bullish' WHEN 'bearish' THEN 'bearish' ELSE 'neutral' END AS sentiment,
           json_extract_string(doc, '$.stocks[' || pos || '].tag') AS tag,
           json_extract_string(doc, '$.stocks[' || pos || '].reason') AS reason
    FROM stock
)
SELECT request_id, report_date, pos, name, code, sentiment,
       CASE sentiment WHEN 'bullish' THEN 'red' WHEN 'bearish' THEN 'green' ELSE 'grey' END AS colour,
       tag, reason
FROM verdicts
