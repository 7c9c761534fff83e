-- Clean listing rows: padded codes, exact repeats once, untraded and KONEX stocks dropped.
SELECT DISTINCT
    snapshot,
    CASE WHEN length(code) >= 6 THEN code ELSE lpad(code, 6, '0') END AS code,
    name, close AS price, market_cap, shares, volume, market
FROM listings
WHERE volume IS DISTINCT FROM 0 AND market IS DISTINCT FROM 'KONEX'
