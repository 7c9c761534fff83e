-- First entry tick to arrive in each session, and the first trade after its arrival.
WITH levelled AS (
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
                WHEN ma10_all IS NULL THEN open >= ma5_all
                ELSE open >= greatest(ma5_all, ma10_all) END AS eligible
        FROM lv
    ),
    open_ticks AS (
        SELECT * FROM st
        WHERE NOT (venue IN ('kr', 'us')
                   AND EXISTS (SELECT 1 FROM holidays h WHERE h.venue = st.venue AND h.day = st.session))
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
                                 ELSE timezone('Asia/Seoul', ts) END AS lt FROM open_ticks))
    ),
    twl AS (
        SELECT c.seq, c.symbol, c.venue, c.ts, c.session, c.hhmm, c.phase, c.price,
            l.target, l.ma5, l.ma10, l.sum4, l.stop, l.eligible
        FROM clocked c LEFT JOIN levels l ON l.symbol = c.symbol AND l.session = c.session
    )
    SELECT seq, symbol, venue, ts, session, hhmm, phase, price, target, ma5, ma10, sum4, stop, eligible FROM twl
), arrived AS (
    SELECT l.*, t.received_at FROM levelled l JOIN (SELECT DISTINCT seq, received_at FROM ticks) t ON t.seq = l.seq
), entries AS (
    SELECT * FROM arrived
    WHERE phase = 'trading' AND (
        (venue IN ('kr', 'us') AND price >= target AND 4 * price >= sum4)
        OR (venue = 'coin' AND eligible AND price > trunc(target)))
    QUALIFY row_number() OVER (PARTITION BY symbol, session ORDER BY received_at, seq) = 1
), fills AS (
    SELECT a.symbol, a.session, a.seq, a.price FROM arrived a
    JOIN entries e ON e.symbol = a.symbol AND e.session = a.session AND a.ts > e.received_at
    QUALIFY row_number() OVER (PARTITION BY a.symbol, a.session ORDER BY a.ts, a.seq) = 1
)
SELECT e.symbol, e.session, e.venue, e.target, e.seq AS trigger_seq, e.price AS trigger_price,
    (epoch_us(e.received_at) - epoch_us(e.ts)) // 1000 AS delay_ms, f.seq AS fill_seq, f.price AS fill_price,
    CASE WHEN e.target <> 0 THEN CAST(f.price AS DOUBLE) / CAST(e.target AS DOUBLE) - 1 END AS slippage
FROM entries e LEFT JOIN fills f ON f.symbol = e.symbol AND f.session = e.session
