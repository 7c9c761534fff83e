-- Breakout levels from the vendors' stored daily bars (newest answer per session) instead of ticks.
WITH bars AS (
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
),
lv AS (
    SELECT symbol, session, venue, open,
        lag(high) OVER w AS ph, lag(low) OVER w AS pl,
        CASE WHEN count(close) OVER w5 = 5 THEN sum(close) OVER w5 * 0.2 END AS ma5_all,
        CASE WHEN count(close) OVER w10 = 10 THEN sum(close) OVER w10 * 0.1 END AS ma10_all,
        CASE WHEN count(close) OVER w4 = 4 THEN sum(close) OVER w4 END AS sum4_all,
        CASE WHEN count(low) OVER w29 >= 1 THEN least(open, min(low) OVER w29) END AS stop_all
    FROM bars
    WINDOW w AS (PARTITION BY symbol ORDER BY session),
        w4 AS (PARTITION BY symbol ORDER BY session ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING),
        w5 AS (PARTITION BY symbol ORDER BY session ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
        w10 AS (PARTITION BY symbol ORDER BY session ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING),
        w29 AS (PARTITION BY symbol ORDER BY session ROWS BETWEEN 29 PRECEDING AND 1 PRECEDING)
), levels AS (
    SELECT symbol, session, venue, open,
        CAST(CASE venue
            WHEN 'kr' THEN trunc(open + 0.5 * (ph - pl))
            WHEN 'us' THEN round_even(round_even(open, 4) + 0.5 * (round_even(ph, 4) - round_even(pl, 4)), 4)
            ELSE open + 0.5 * (ph - pl) END AS DECIMAL(38,10)) AS target,
        CAST(CASE WHEN venue = 'coin' THEN ma5_all END AS DECIMAL(38,10)) AS ma5,
        CAST(CASE WHEN venue = 'coin' THEN ma10_all END AS DECIMAL(38,10)) AS ma10,
        CAST(CASE WHEN venue IN ('kr', 'us') THEN sum4_all END AS DECIMAL(20,8)) AS sum4,
        CAST(CASE WHEN venue = 'coin' THEN stop_all END AS DECIMAL(20,8)) AS stop,
        CASE WHEN venue <> 'coin' THEN NULL
            WHEN ma5_all IS NULL AND ma10_all IS NULL THEN true
            WHEN ma10_all IS NULL THEN coalesce(open >= ma5_all, true)
            ELSE coalesce(open >= greatest(ma5_all, ma10_all), true) END AS eligible
    FROM lv
)
SELECT symbol, session, venue, open, target, ma5, ma10, sum4, stop, eligible FROM levels
