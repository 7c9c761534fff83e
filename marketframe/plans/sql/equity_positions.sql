-- Positions of every KR and US balance answer, with venue rounding.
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
