-- One bar per (symbol, session) from the vendors' stored answers; the newest readable answer wins.
WITH readable AS (
    SELECT symbol, venue, received_at, body FROM bar_responses
    WHERE json_valid(body) AND (
        (venue = 'coin' AND json_type(body) = 'ARRAY')
        OR (venue IN ('kr', 'us') AND json_type(body) = 'OBJECT'
            AND coalesce(json_extract_string(body, '$.rt_cd'), '0') = '0'))
), elements AS (
    SELECT symbol, venue, received_at,
        json_extract_string(body, '$[' || i || '].session') AS d,
        json_extract_string(body, '$[' || i || '].open') AS o,
        json_extract_string(body, '$[' || i || '].high') AS h,
        json_extract_string(body, '$[' || i || '].low') AS l,
        json_extract_string(body, '$[' || i || '].close') AS c
    FROM readable, range(CAST(coalesce(json_array_length(body), 0) AS BIGINT)) AS r(i)
    WHERE venue = 'coin'
    UNION ALL
    SELECT symbol, venue, received_at,
        json_extract_string(body, '$.output[' || i || '].stck_bsop_date'),
        json_extract_string(body, '$.output[' || i || '].stck_oprc'),
        json_extract_string(body, '$.output[' || i || '].stck_hgpr'),
        json_extract_string(body, '$.output[' || i || '].stck_lwpr'),
        json_extract_string(body, '$.output[' || i || '].stck_clpr')
    FROM readable, range(CAST(coalesce(json_array_length(body, '$.output'), 0) AS BIGINT)) AS r(i)
    WHERE venue = 'kr'
    UNION ALL
    SELECT symbol, venue, received_at,
        json_extract_string(body, '$.output2[' || i || '].xymd'),
        json_extract_string(body, '$.output2[' || i || '].open'),
        json_extract_string(body, '$.output2[' || i || '].high'),
        json_extract_string(body, '$.output2[' || i || '].low'),
        json_extract_string(body, '$.output2[' || i || '].clos')
    FROM readable, range(CAST(coalesce(json_array_length(body, '$.output2'), 0) AS BIGINT)) AS r(i)
    WHERE venue = 'us'
), parsed AS (
    SELECT symbol, venue, received_at,
        CAST(CASE
            WHEN regexp_full_match(trim(d), '\d{4}-\d{2}-\d{2}') THEN try_strptime(trim(d), '%Y-%m-%d')
            WHEN regexp_full_match(trim(d), '\d{8}') THEN try_strptime(trim(d), '%Y%m%d') END AS DATE) AS session,
        TRY_CAST(trim(o) AS DECIMAL(20,8)) AS open, TRY_CAST(trim(h) AS DECIMAL(20,8)) AS high,
        TRY_CAST(trim(l) AS DECIMAL(20,8)) AS low, TRY_CAST(trim(c) AS DECIMAL(20,8)) AS close
    FROM elements
)
SELECT symbol, session, venue, open, high, low, close, received_at FROM parsed
WHERE session IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, session ORDER BY received_at DESC) = 1
