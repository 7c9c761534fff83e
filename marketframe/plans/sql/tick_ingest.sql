-- Distinct ticks with their venue session date.
WITH dt AS (
    SELECT DISTINCT symbol, venue, ts, seq, price, received_at FROM ticks
), st AS (
    SELECT *, CASE venue
        WHEN 'coin' THEN CAST(timezone('UTC', ts) AS DATE)
        WHEN 'kr' THEN CAST(timezone('Asia/Seoul', ts) AS DATE)
        WHEN 'us' THEN CAST(timezone('America/New_York', ts) AS DATE) END AS session
    FROM dt
)
SELECT seq, symbol, venue, ts, price, received_at, session FROM st
