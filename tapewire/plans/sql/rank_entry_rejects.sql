-- Ranking entries dropped by code cleaning, with the cleaned code and why.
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
), cleaned AS (
    SELECT *, trim(replace(replace(sc, 'SZ', ''), 'SH', ''), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS cleaned FROM entries
)
SELECT seq, pos, day, sc, cleaned, rk,
    CASE WHEN sc IS NULL THEN 'missing' WHEN contains(sc, 'BJ') THEN 'bj_marker' ELSE 'not_six_digits' END AS reason
FROM cleaned
WHERE sc IS NULL OR NOT regexp_matches(cleaned, '^[0-9]{6}$')
