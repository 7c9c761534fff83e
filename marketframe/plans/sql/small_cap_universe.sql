-- The smallest fifth of each snapshot's clean listing by market cap, plus one row.
WITH clean AS (
    SELECT DISTINCT snapshot,
        CASE WHEN length(code) >= 6 THEN code ELSE lpad(code, 6, '0') END AS code,
        name, close AS price, market_cap, shares, volume, market
    FROM listings
    WHERE volume IS DISTINCT FROM 0 AND market IS DISTINCT FROM 'KONEX'
), ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY snapshot ORDER BY market_cap ASC NULLS LAST, code) AS cut_rank,
        count(*) OVER (PARTITION BY snapshot) AS n
    FROM clean
)
SELECT snapshot, code, name, price, market_cap, shares, volume, market, CAST(cut_rank AS INTEGER) AS cut_rank
FROM ranked
WHERE cut_rank <= floor(n * 0.2) + 1
