-- Every watched symbol's reported position at every breakout balance answer.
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
SELECT account, venue, received_at, symbol, qty, avg_price FROM wp
