-- Holdings of every desk balance answer, one row per plain code.
WITH desk AS (
    SELECT account, received_at,
        TRY_CAST(trim(json_extract_string(body, '$."d+2추정예수금"')) AS BIGINT) AS cash,
        TRY_CAST(trim(json_extract_string(body, '$."총평가금액"')) AS BIGINT) AS valuation,
        TRY_CAST(trim(json_extract_string(body, '$."조회건수"')) AS BIGINT) AS holdings,
        body
    FROM account_responses WHERE venue = 'desk' AND kind = 'balance'
), desk_items AS (
    SELECT d.account, d.received_at, i AS pos,
        json_extract_string(d.body, '$.holdings[' || i || ']."종목번호"') AS raw_code,
        json_extract_string(d.body, '$.holdings[' || i || ']."종목명"') AS name,
        TRY_CAST(trim(json_extract_string(d.body, '$.holdings[' || i || ']."보유수량"')) AS BIGINT) AS qty,
        abs(TRY_CAST(trim(json_extract_string(d.body, '$.holdings[' || i || ']."현재가"')) AS BIGINT)) AS price
    FROM desk d, range(CAST(coalesce(json_array_length(d.body, '$.holdings'), 0) AS BIGINT)) AS r(i)
), desk_holdings AS (
    SELECT account, received_at, code, arg_min(name, pos) AS name, sum(qty) AS qty, arg_min(price, pos) AS price
    FROM (SELECT *, regexp_replace(raw_code, '^A', '') AS c0 FROM desk_items),
         LATERAL (SELECT CASE WHEN length(c0) >= 6 THEN c0 ELSE lpad(c0, 6, '0') END AS code)
    GROUP BY account, received_at, code
)
SELECT account, received_at, code, name, qty, price FROM desk_holdings
