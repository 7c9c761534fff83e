-- Daily OHLC bars per symbol and venue session from distinct ticks.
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
