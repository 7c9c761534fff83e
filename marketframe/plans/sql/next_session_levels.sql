-- Levels of the session after each symbol's latest bar.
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
), aged AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY session DESC) AS age FROM bars
), newest AS (
    SELECT symbol, venue, session AS last_session,
        0.5 * CASE WHEN venue = 'us' THEN round_even(high, 4) - round_even(low, 4) ELSE high - low END AS half_range
    FROM aged WHERE age = 1
), sums AS (
    SELECT symbol, count(*) AS n, sum(close) FILTER (age <= 5) AS c5, sum(close) FILTER (age <= 10) AS c10,
        sum(close) FILTER (age <= 4) AS c4, min(low) FILTER (age <= 29) AS low29
    FROM aged GROUP BY symbol
)
SELECT symbol, venue, last_session, CAST(half_range AS DECIMAL(38,10)) AS half_range,
    CASE WHEN venue = 'coin' AND n >= 5 THEN CAST(c5 * 0.2 AS DECIMAL(38,10)) END AS ma5,
    CASE WHEN venue = 'coin' AND n >= 10 THEN CAST(c10 * 0.1 AS DECIMAL(38,10)) END AS ma10,
    CASE WHEN venue = 'coin' THEN low29 END AS low29,
    CASE WHEN venue <> 'coin' AND n >= 4 THEN CAST(c4 AS DECIMAL(20,8)) END AS sum4
FROM newest JOIN sums USING (symbol)
