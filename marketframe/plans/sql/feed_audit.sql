-- Daily bars of the tick feed against the vendors' finished bars.
WITH feed AS (
    WITH dt AS (
        SELECT DISTINCT symbol, venue, ts, seq, price, received_at FROM ticks
    ), st AS (
        SELECT *, CASE venue
            WHEN 'coin' THEN CAST(timezone('UTC', ts) AS DATE)
            WHEN 'kr' THEN CAST(timezone('Asia/Seoul', ts) AS DATE)
            WHEN 'us' THEN CAST(timezone('America/New_York', ts) AS DATE) END AS session
        FROM dt
    ),
    bars AS (
        SELECT symbol, session, venue, arg_min(price, (ts, seq)) AS open, max(price) AS high, min(price) AS low,
            arg_max(price, (ts, seq)) AS close, count(*) AS n_ticks
        FROM st GROUP BY symbol, session, venue
    )
    SELECT symbol, session, venue, open, high, low, close, n_ticks FROM bars
), vendor AS (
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
), finished AS (
    SELECT * FROM vendor
    WHERE open + high + low + close IS NOT NULL
      AND CAST(timezone(CASE venue WHEN 'coin' THEN 'UTC' WHEN 'kr' THEN 'Asia/Seoul' ELSE 'America/New_York' END, received_at) AS DATE) > session
), pairs AS (
    SELECT coalesce(f.symbol, v.symbol) AS symbol, coalesce(f.session, v.session) AS session,
        coalesce(f.venue, v.venue) AS venue, f.n_ticks, f.open AS fo, f.high AS fh, f.low AS fl, f.close AS fc,
        v.open AS vo, v.high AS vh, v.low AS vl, v.close AS vc
    FROM feed f FULL JOIN finished v ON v.symbol = f.symbol AND v.session = f.session
)
SELECT symbol, session, venue, coalesce(n_ticks, 0) AS n_ticks,
    CASE WHEN vo IS NULL THEN 'unchecked' WHEN fo IS NULL THEN 'missing'
        WHEN vh > fh OR vl < fl THEN 'lost_trades'
        WHEN vo <> fo OR vh <> fh OR vl <> fl OR vc <> fc THEN 'differs' ELSE 'equal' END AS status,
    CAST(0.5 * ((vh - vl) - (fh - fl)) AS DECIMAL(38,10)) AS target_shift
FROM pairs p
WHERE session >= (SELECT min(session) FROM feed f WHERE f.venue = p.venue)
  AND session <= (SELECT max(session) FROM feed f WHERE f.venue = p.venue)
  AND (venue = 'coin' OR NOT EXISTS (SELECT 1 FROM holidays h WHERE h.venue = p.venue AND h.day = p.session))
