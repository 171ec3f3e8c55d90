-- Every news payload that yields no items, with the first reason that applies.
WITH payload AS (
    SELECT DISTINCT ON (seq) seq, fetched_ts, key, status, body FROM news_payloads
), spans AS (
    SELECT *, CASE WHEN status = 200 THEN regexp_extract(body, '(\{.*\})', 1) END AS span FROM payload
), classified AS (
    SELECT *,
        CASE WHEN status <> 200 THEN 'status'
             WHEN span = '' THEN 'no_object'
             WHEN NOT json_valid(span) THEN 'bad_json'
             WHEN coalesce(json_type(span, '$.LivesList'), 'MISSING') <> 'ARRAY' THEN 'no_list'
             WHEN json_array_length(span, '$.LivesList') = 0 THEN 'empty_list'
        END AS reason
    FROM spans
)
SELECT seq, fetched_ts, key, status, reason, body FROM classified WHERE reason IS NOT NULL
