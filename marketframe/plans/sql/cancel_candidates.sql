-- First unfilled order of each account's latest open-order answer.
WITH oa AS (
    SELECT account, received_at, body FROM account_responses
    WHERE kind = 'open_orders' AND json_valid(body) AND json_extract_string(body, '$.rt_cd') = '0'
), oo AS (
    SELECT o.account, o.received_at, CAST(i + 1 AS INTEGER) AS position,
        json_extract_string(o.body, '$.output[' || i || '].odno') AS order_id,
        json_extract_string(o.body, '$.output[' || i || '].pdno') AS symbol,
        json_extract_string(o.body, '$.output[' || i || '].side') AS side,
        TRY_CAST(trim(json_extract_string(o.body, '$.output[' || i || '].ft_ord_qty')) AS DECIMAL(20,8)) AS qty
    FROM oa o, range(CAST(coalesce(json_array_length(o.body, '$.output'), 0) AS BIGINT)) AS r(i)
)
SELECT oo.* FROM oo
JOIN (SELECT account, max(received_at) AS received_at FROM oa GROUP BY account) latest USING (account, received_at)
WHERE position <= 1
