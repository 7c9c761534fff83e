-- Distinct ticks without equity ticks on their venue's closed days.
WITH dt AS (
    SELECT DISTINCT symbol, venue, ts, seq, price, received_at FROM ticks
), st AS (
    SELECT *, CASE venue
        WHEN 'coin' THEN CAST(timezone('UTC', ts) AS DATE)
        WHEN 'kr' THEN CAST(timezone('Asia/Seoul', ts) AS DATE)
        WHEN 'us' THEN CAST(timezone('America/New_York', ts) AS DATE) END AS session
    FROM dt
),
open_ticks AS (
    SELECT * FROM st
    WHERE NOT (venue IN ('kr', 'us')
               AND EXISTS (SELECT 1 FROM holidays h WHERE h.venue = st.venue AND h.day = st.session))
)
SELECT seq, symbol, venue, ts, session, price FROM open_ticks
