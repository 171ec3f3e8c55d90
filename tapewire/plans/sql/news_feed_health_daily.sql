-- Per local day and news list: polls, failures, items, distinct stories, late payloads.
WITH payload AS (
    SELECT DISTINCT ON (seq) seq, fetched_ts, key, status, body FROM news_payloads
), ordered AS (
    SELECT *, max(fetched_ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM payload
), spans AS (
    SELECT *, CASE WHEN status = 200 THEN regexp_extract(body, '(\{.*\})', 1) END AS span FROM ordered
), classified AS (
    SELECT *,
        CASE WHEN status <> 200 THEN 'status'
             WHEN span = '' THEN 'no_object'
             WHEN NOT json_valid(span) THEN 'bad_json'
             WHEN coalesce(json_type(span, '$.LivesList'), 'MISSING') <> 'ARRAY' THEN 'no_list'
             WHEN json_array_length(span, '$.LivesList') = 0 THEN 'empty_list'
        END AS reason,
        coalesce(fetched_ts + INTERVAL 25 HOUR < prior_max, false) AS late,
        CAST(DATE '1970-01-01' + CAST(floor((epoch_us(fetched_ts) + 28800000000) / 86400000000) AS INTEGER) AS DATE) AS day
    FROM spans
), items AS (
    SELECT day, key, json_extract_string(span, '$.LivesList[' || i || '].id') AS news_id
    FROM (SELECT day, key, span, unnest(range(CAST(json_array_length(span, '$.LivesList') AS BIGINT))) AS i FROM classified WHERE reason IS NULL)
), polls AS (
    SELECT day, key, count(*) AS polls, count(*) FILTER (WHERE reason IS NULL) AS ok_polls,
           count(*) FILTER (WHERE reason IS NOT NULL AND reason <> 'empty_list') AS failed_polls,
           count(*) FILTER (WHERE late) AS late_payloads
    FROM classified GROUP BY day, key
), item_counts AS (
    SELECT day, key, count(*) AS items, count(DISTINCT news_id) AS distinct_stories FROM items GROUP BY day, key
)
SELECT p.day, p.key AS list_id, p.polls, p.ok_polls, p.failed_polls,
       coalesce(i.items, 0) AS items, coalesce(i.distinct_stories, 0) AS distinct_stories, p.late_payloads
FROM polls p LEFT JOIN item_counts i ON i.day = p.day AND i.key IS NOT DISTINCT FROM p.key
