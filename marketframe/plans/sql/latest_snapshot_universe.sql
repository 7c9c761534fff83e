-- The newest snapshot of the statement-based universe.
WITH clean AS (
    SELECT DISTINCT snapshot, CASE WHEN length(code) >= 6 THEN code ELSE lpad(code, 6, '0') END AS code,
        name, close AS price, market_cap, shares, volume, market
    FROM listings
    WHERE volume IS DISTINCT FROM 0 AND market IS DISTINCT FROM 'KONEX'
),
cut AS (
    SELECT * FROM (
        SELECT *,
            row_number() OVER (PARTITION BY snapshot ORDER BY market_cap ASC NULLS LAST, code) AS cut_rank,
            count(*) OVER (PARTITION BY snapshot) AS n
        FROM clean)
    WHERE cut_rank <= floor(n * 0.2) + 1
),
cells AS (
    SELECT snapshot, CASE WHEN length(code) >= 6 THEN code ELSE lpad(code, 6, '0') END AS code, statement, period, item,
        CASE WHEN isnan(value) THEN NULL ELSE value END AS value
    FROM statement_cells
), newest AS (
    SELECT snapshot, code, statement, max(period) AS period FROM cells GROUP BY ALL
), latest AS (
    SELECT c.* FROM cells c JOIN newest n USING (snapshot, code, statement, period)
), items AS (
    SELECT snapshot, code,
        max(CASE WHEN item = 'Net Income' THEN coalesce(value, 0) END) AS ni,
        max(CASE WHEN item = 'Gross Profit' THEN coalesce(value, 0) END) AS gp,
        max(CASE WHEN item = 'Total Assets' THEN coalesce(value, 0) END) AS ta,
        max(CASE WHEN item = 'Total Liab' THEN coalesce(value, 0) END) AS tl,
        max(CASE WHEN item = 'Total Cash From Operating Activities' THEN coalesce(value, 0) END) AS cf
    FROM latest GROUP BY ALL
),
gated AS (
    SELECT u.snapshot, u.code, u.name, u.price, u.market_cap, u.shares, u.volume, u.market,
        CAST(u.shares AS DOUBLE) AS s, i.ni, i.gp, i.ta, i.tl, i.cf,
        (u.shares IS NOT NULL AND u.shares <> 0 AND i.ni IS NOT NULL) AS g1
    FROM cut u LEFT JOIN items i USING (snapshot, code)
), universe AS (
    SELECT snapshot, code, name, price, market_cap, shares, volume, market,
        CASE WHEN g1 THEN ni / s ELSE 0.0 END AS eps,
        CASE WHEN g1 AND gp IS NOT NULL AND ta IS NOT NULL AND tl IS NOT NULL THEN (ta - tl) / s ELSE 0.0 END AS bps,
        CASE WHEN g1 AND gp IS NOT NULL AND ta IS NOT NULL AND tl IS NOT NULL AND cf IS NOT NULL THEN cf / s ELSE 0.0 END AS cfps,
        CASE WHEN g1 AND gp IS NOT NULL THEN gp / s ELSE 0.0 END AS sps
    FROM gated
)
SELECT * FROM universe WHERE snapshot = (SELECT max(snapshot) FROM universe)
