-- Broker quotes with six-digit codes and unsigned integer prices.
WITH q AS (
    SELECT seq, code, ts, regexp_replace(raw_price, '^\s+|\s+$', '', 'g') AS t FROM quotes
)
SELECT seq,
    CASE WHEN length(code) >= 6 THEN code ELSE lpad(code, 6, '0') END AS code,
    ts,
    CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN abs(TRY_CAST(t AS BIGINT)) END AS price
FROM q
