-- Venue-local date, HHMM clock, session and phase of every distinct tick.
WITH dt AS (
    SELECT DISTINCT symbol, venue, ts, seq, price, received_at FROM ticks
), st AS (
    SELECT *, CASE venue
        WHEN 'coin' THEN CAST(timezone('UTC', ts) AS DATE)
        WHEN 'kr' THEN CAST(timezone('Asia/Seoul', ts) AS DATE)
        WHEN 'us' THEN CAST(timezone('America/New_York', ts) AS DATE) END AS session
    FROM dt
),
clocked AS (
    SELECT *, CASE
        WHEN venue = 'coin' THEN CASE WHEN hhmm = 859 THEN 'closing' ELSE 'trading' END
        WHEN venue = 'kr' AND hhmm >= 910 AND hhmm < 1515 THEN 'trading'
        WHEN venue = 'kr' AND hhmm >= 1515 AND hhmm < 1520 THEN 'closing'
        WHEN venue = 'us' AND hhmm >= 940 AND hhmm < 1545 THEN 'trading'
        WHEN venue = 'us' AND hhmm >= 1545 AND hhmm < 1550 THEN 'closing'
        ELSE 'closed' END AS phase
    FROM (
        SELECT *, CAST(lt AS DATE) AS local_date, CAST(hour(lt) * 100 + minute(lt) AS INTEGER) AS hhmm
        FROM (SELECT *, CASE WHEN venue = 'us' THEN timezone('America/New_York', ts)
                             ELSE timezone('Asia/Seoul', ts) END AS lt FROM st))
)
SELECT seq, symbol, venue, ts, local_date, hhmm, session, phase FROM clocked
