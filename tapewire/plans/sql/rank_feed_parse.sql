-- Every entry of every readable popularity poll, one row per (seq, pos).
WITH payload AS (
    SELECT DISTINCT ON (seq) seq, fetched_ts, body FROM rank_payloads WHERE status = 200
), readable AS (
    SELECT * FROM payload
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
), item AS (
    SELECT seq, fetched_ts, body, unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS pos FROM readable
), entries AS (
    SELECT seq, CAST(pos AS INTEGER) AS pos, fetched_ts AS poll_ts,
           CAST(DATE '1970-01-01' + CAST(floor((epoch_us(fetched_ts) + 28800000000) / 86400000000) AS INTEGER) AS DATE) AS day,
           json_extract_string(body, '$.data[' || pos || '].sc') AS sc,
           TRY_CAST(json_extract_string(body, '$.data[' || pos || '].rk') AS INTEGER) AS rk,
           coalesce(TRY_CAST(json_extract_string(body, '$.data[' || pos || '].mainForce') AS DOUBLE), 0.0) AS heat
    FROM item
)
SELECT * FROM entries
