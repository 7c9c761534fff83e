-- Currency records of every coin balance answer.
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
