-- Each account's reported holdings at the latest close of every session.
WITH coins AS (
    WITH coin AS (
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
    )
    SELECT account, received_at, currency, unit_currency, symbol, balance, avg_buy_price FROM coin_balances
), equities AS (
    WITH eqa AS (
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
    )
    SELECT account, venue, received_at, symbol, qty, avg_price FROM equity_positions
), open_ticks AS (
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
), bars AS (
    SELECT symbol, venue, session, arg_max(price, (ts, seq)) AS close FROM open_ticks GROUP BY symbol, venue, session
), answers AS (
    SELECT DISTINCT account, venue, received_at, CAST(timezone(CASE venue WHEN 'coin' THEN 'UTC' WHEN 'kr' THEN 'Asia/Seoul' ELSE 'America/New_York' END, received_at) AS DATE) AS day
    FROM account_responses WHERE kind = 'balance' AND venue IN ('coin', 'kr', 'us')
), latest AS (
    SELECT account, venue, day, max(received_at) AS received_at FROM answers GROUP BY account, venue, day
), dated AS (
    SELECT a.account, a.venue, s.session, l.received_at
    FROM (SELECT DISTINCT account, venue FROM answers) a
    JOIN (SELECT DISTINCT venue, session FROM bars) s ON s.venue = a.venue
    ASOF JOIN latest l ON l.account = a.account AND l.venue = a.venue AND s.session >= l.day
), held AS (
    SELECT account, received_at, symbol, balance AS qty, avg_buy_price AS cost FROM coins
    WHERE symbol IS NOT NULL AND balance > 0 AND avg_buy_price > 0
    UNION ALL
    SELECT account, received_at, symbol, qty, avg_price FROM equities WHERE qty > 0 AND avg_price > 0
), holdings AS (
    SELECT d.account, d.venue, d.session, h.symbol, h.qty, h.cost, b.close AS price
    FROM dated d JOIN held h ON h.account = d.account AND h.received_at = d.received_at
    ASOF LEFT JOIN bars b ON b.symbol = h.symbol AND b.venue = d.venue AND d.session >= b.session
), profit AS (
    SELECT d.account, d.venue, d.session, count(h.symbol) AS n_held, count(h.symbol) - count(h.price) AS n_unpriced,
        CAST(round_even(coalesce(sum(h.qty * h.cost) FILTER (h.price IS NOT NULL), 0), 8) AS DECIMAL(38,8)) AS cost,
        CAST(round_even(coalesce(sum(h.qty * h.price), 0), 8) AS DECIMAL(38,8)) AS market_value
    FROM dated d LEFT JOIN holdings h ON h.account = d.account AND h.venue = d.venue AND h.session = d.session
    GROUP BY d.account, d.venue, d.session
)
SELECT account, venue, session, n_held, n_unpriced, cost, market_value, market_value - cost AS profit,
    CASE WHEN cost <> 0 THEN CAST(market_value - cost AS DOUBLE) / CAST(cost AS DOUBLE) END AS profit_share
FROM profit
