-- Each stored model answer read into focus items, market summary and stock verdicts, or marked 'error'.
WITH content AS (
    SELECT request_id, report_date, answered_ts,
           CASE WHEN status = 200 AND json_valid(body) AND json_type(body, '$.choices[0].message.content') = 'VARCHAR'
                THEN trim(replace(replace(json_extract_string(body, '$.choices[0].message.content'), '```json', ''), '```', ''), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))
           END AS doc
    FROM model_responses
), judged AS (
    SELECT *, coalesce(json_valid(doc) AND json_type(doc) = 'OBJECT', false) AS ok FROM content
)
SELECT request_id, report_date, answered_ts,
       CASE WHEN ok THEN 'ok' ELSE 'error' END AS state,
       CASE WHEN ok AND json_type(doc, '$.news_summary') = 'ARRAY'
            THEN list_transform(range(CAST(json_array_length(doc, '$.news_summary') AS BIGINT)),
                                lambda i: json_extract_string(doc, '$.news_summary[' || i || ']'))
            ELSE CAST([] AS VARCHAR[]) END AS news_summary,
       CASE WHEN ok THEN json_extract_string(doc, '$.market_summary') ELSE 'AI 接口异常' END AS market_summary,
       CASE WHEN ok AND json_type(doc, '$.stocks') = 'ARRAY'
            THEN list_transform(range(CAST(json_array_length(doc, '$.stocks') AS BIGINT)),
                                lambda i: struct_pack(
                                    name := json_extract_string(doc, '$.stocks[' || i || '].name'),
                                    code := json_extract_string(doc, '$.stocks[' || i || '].code'),
                                    sentiment := json_extract_string(doc, '$.stocks[' || i || '].sentiment'),
                                    tag := json_extract_string(doc, '$.stocks[' || i || '].tag'),
                                    reason := json_extract_string(doc, '$.stocks[' || i || '].reason')))
            ELSE [] END AS stocks
FROM judged
