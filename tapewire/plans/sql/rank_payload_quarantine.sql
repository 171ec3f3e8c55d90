-- Every ranking payload that yields no entries, with the first reason that applies.
WITH payload AS (
    SELECT DISTINCT ON (seq) seq, fetched_ts, status, body FROM rank_payloads
), classified AS (
    SELECT *,
        CASE WHEN status <> 200 THEN 'status'
             WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'bad_json'
             WHEN coalesce(json_type(body, '$.data'), 'MISSING') <> 'ARRAY' THEN 'no_data'
             WHEN json_array_length(body, '$.data') = 0 THEN 'empty_data'
        END AS reason
    FROM payload
)
SELECT seq, fetched_ts, status, reason, body FROM classified WHERE reason IS NOT NULL
