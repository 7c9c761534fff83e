-- Trend gate per watched coin and session, and the sale of a dropped holding.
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
coin AS (
    SELECT account, received_at, body FROM account_responses WHERE venue = 'coin' AND kind = 'balance'
), coin_rows AS (
    SELECT c.account, c.received_at,
        json_extract_string(c.body, '$[' || i || '].currency') AS currency,
        json_extract_string(c.body, '$[' || i || '].unit_currency') AS unit_currency,
        TRY_CAST(trim(json_extract_string(c.body, '$[' || i || '].balance')) AS DECIMAL(20,8)) AS balance,
        TRY_CAST(trim(json_extract_string(c.body, '$[' || i || '].avg_buy_price')) AS DECIMAL(20,8)) AS avg_buy_price
    FROM coin c, range(CAST(coalesce(json_array_length(c.body), 0) AS BIGINT)) AS r(i)
), coin_balances AS (
    SELECT account, received_at, currency, unit_currency,
        CASE WHEN currency <> unit_currency THEN unit_currency || '-' || currency END AS symbol,
        balance, avg_buy_price
    FROM coin_rows
), coin_equity AS (
    SELECT c.account, c.received_at,
        CAST(coalesce(sum(r.balance) FILTER (WHERE r.currency = 'KRW'), 0) AS DECIMAL(38,8)) AS cash,
        CAST(round_even(coalesce(sum(r.balance) FILTER (WHERE r.currency = 'KRW'), 0)
            + coalesce(sum(r.balance * r.avg_buy_price) FILTER (WHERE r.currency <> 'KRW' AND r.avg_buy_price <> 0), 0), 8)
            AS DECIMAL(38,8)) AS equity,
        CAST(count(*) FILTER (WHERE r.currency <> 'KRW' AND r.avg_buy_price <> 0) AS INTEGER) AS n_held
    FROM coin c LEFT JOIN coin_rows r USING (account, received_at)
    GROUP BY c.account, c.received_at
),
eqa AS (
    SELECT account, venue, received_at, body FROM account_responses WHERE venue IN ('kr', 'us') AND kind = 'balance'
), eq_items AS (
    SELECT e.account, e.venue, e.received_at, i AS pos,
        json_extract_string(e.body, '$.output1[' || i || '].pdno') AS symbol,
        CASE WHEN e.venue = 'kr'
            THEN TRY_CAST(trim(json_extract_string(e.body, '$.output1[' || i || '].hldg_qty')) AS DECIMAL(20,8))
            ELSE round_even(TRY_CAST(trim(json_extract_string(e.body, '$.output1[' || i || '].ccld_qty_smtl1')) AS DECIMAL(20,8)), 0)
            END AS qty,
        CASE WHEN e.venue = 'kr'
            THEN round_even(TRY_CAST(trim(json_extract_string(e.body, '$.output1[' || i || '].pchs_avg_pric')) AS DECIMAL(20,8)), 0)
            ELSE TRY_CAST(trim(json_extract_string(e.body, '$.output1[' || i || '].avg_unpr3')) AS DECIMAL(20,8))
            END AS avg_price
    FROM eqa e, range(CAST(coalesce(json_array_length(e.body, '$.output1'), 0) AS BIGINT)) AS r(i)
), equity_positions AS (
    SELECT account, venue, received_at, symbol, CAST(sum(qty) AS DECIMAL(20,8)) AS qty,
        CAST(arg_min(avg_price, pos) AS DECIMAL(20,8)) AS avg_price
    FROM eq_items GROUP BY account, venue, received_at, symbol
),
answers AS (
    SELECT account, venue, received_at FROM account_responses
    WHERE venue IN ('coin', 'kr', 'us') AND kind = 'balance'
), watched AS (
    SELECT DISTINCT account, symbol FROM watchlist
), held AS (
    SELECT account, received_at, symbol, balance AS qty, avg_buy_price AS avg_price
    FROM coin_balances WHERE symbol IS NOT NULL AND avg_buy_price <> 0
    UNION ALL
    SELECT account, received_at, symbol, qty, avg_price FROM equity_positions
), wp AS (
    SELECT a.account, a.venue, a.received_at, w.symbol,
        CAST(coalesce(h.qty, 0) AS DECIMAL(20,8)) AS qty, CAST(coalesce(h.avg_price, 0) AS DECIMAL(20,8)) AS avg_price
    FROM answers a JOIN watched w USING (account)
    LEFT JOIN held h ON h.account = a.account AND h.received_at = a.received_at AND h.symbol = w.symbol
), flagged AS (
    SELECT *, lag(qty) OVER w AS pq, lag(avg_price) OVER w AS pa, row_number() OVER w AS rn
    FROM wp WINDOW w AS (PARTITION BY account, symbol ORDER BY received_at)
), intervals AS (
    SELECT account, venue, symbol, received_at AS valid_from,
        lead(received_at) OVER (PARTITION BY account, symbol ORDER BY received_at) AS valid_to, qty, avg_price
    FROM flagged WHERE rn = 1 OR pq IS DISTINCT FROM qty OR pa IS DISTINCT FROM avg_price
)
, grid AS (
    SELECT w.account, w.symbol, l.session, l.eligible AS passes, timezone('UTC', CAST(l.session AS TIMESTAMP)) AS t
    FROM (SELECT DISTINCT account, symbol FROM watchlist WHERE venue = 'coin') w
    JOIN levels l ON l.symbol = w.symbol AND l.venue = 'coin'
), gated AS (
    SELECT g.account, g.symbol, g.session, g.passes, CAST(coalesce(i.qty, 0) AS DECIMAL(20,8)) AS held_qty
    FROM grid g LEFT JOIN intervals i ON i.account = g.account AND i.symbol = g.symbol AND i.venue = 'coin'
        AND i.valid_from <= g.t AND (i.valid_to IS NULL OR g.t < i.valid_to)
)
SELECT account, symbol, session, passes, held_qty,
    CAST(CASE WHEN NOT passes AND held_qty > 0 THEN held_qty ELSE 0 END AS DECIMAL(20,8)) AS sell_qty
FROM gated
