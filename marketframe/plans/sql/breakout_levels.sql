-- Target, averages, sum of closes, stop and trend eligibility of every bar.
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
)
SELECT symbol, session, venue, open, target, ma5, ma10, sum4, stop, eligible FROM levels
