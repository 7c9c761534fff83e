-- Returns until the next snapshot of the market's cheap and dear stocks, by valuation factor.
WITH clean AS (
    SELECT DISTINCT
        snapshot,
        CASE WHEN length(code) >= 6 THEN code ELSE lpad(code, 6, '0') END AS code,
        name, close AS price, market_cap, shares, volume, market
    FROM listings
    WHERE volume IS DISTINCT FROM 0 AND market IS DISTINCT FROM 'KONEX'
), shares AS (
    WITH clean AS (
        SELECT DISTINCT snapshot,
            CASE WHEN length(code) >= 6 THEN code ELSE lpad(code, 6, '0') END AS code,
            name, close AS price, market_cap, shares, volume, market
        FROM listings
        WHERE volume IS DISTINCT FROM 0 AND market IS DISTINCT FROM 'KONEX'
    ), cells AS (
        SELECT snapshot,
            CASE WHEN length(code) >= 6 THEN code ELSE lpad(code, 6, '0') END AS code,
            statement, period, item,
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
    ), gated AS (
        SELECT c.snapshot, c.code, CAST(c.shares AS DOUBLE) AS s, i.*,
            (c.shares IS NOT NULL AND c.shares <> 0 AND i.ni IS NOT NULL) AS g1
        FROM clean c LEFT JOIN items i USING (snapshot, code)
    )
    SELECT snapshot, code,
        CASE WHEN g1 THEN ni / s ELSE 0.0 END AS eps,
        CASE WHEN g1 AND gp IS NOT NULL AND ta IS NOT NULL AND tl IS NOT NULL THEN (ta - tl) / s ELSE 0.0 END AS bps,
        CASE WHEN g1 AND gp IS NOT NULL AND ta IS NOT NULL AND tl IS NOT NULL AND cf IS NOT NULL THEN cf / s ELSE 0.0 END AS cfps,
        CASE WHEN g1 AND gp IS NOT NULL THEN gp / s ELSE 0.0 END AS sps
    FROM gated
), following AS (
    SELECT snapshot, lead(snapshot) OVER (ORDER BY snapshot) AS later FROM (SELECT DISTINCT snapshot FROM listings)
), grid AS (
    SELECT snapshot, later, factor FROM following, (VALUES ('per'), ('pbr'), ('pcr'), ('psr')) AS f(factor)
    WHERE later IS NOT NULL
), ratios AS (
    SELECT g.snapshot, g.later, g.factor, c.code, c.price,
        c.price / nullif(CASE g.factor WHEN 'per' THEN s.eps WHEN 'pbr' THEN s.bps WHEN 'pcr' THEN s.cfps ELSE s.sps END, 0) AS ratio
    FROM grid g JOIN clean c ON c.snapshot = g.snapshot JOIN shares s ON s.snapshot = c.snapshot AND s.code = c.code
), valued AS (
    SELECT r.*, n.close / r.price - 1 AS gain
    FROM ratios r LEFT JOIN (SELECT DISTINCT snapshot, lpad(code, greatest(6, length(code))::INT, '0') AS code, close FROM listings WHERE close > 0) n
        ON n.snapshot = r.later AND n.code = r.code
    WHERE r.price > 0 AND r.ratio > 0 AND isfinite(r.ratio)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY snapshot, factor ORDER BY ratio, code) AS place,
        count(*) OVER (PARTITION BY snapshot, factor) AS n,
        rank() OVER (PARTITION BY snapshot, factor ORDER BY ratio)
            + (count(*) OVER (PARTITION BY snapshot, factor, ratio) - 1) / 2 AS ratio_rank,
        rank() OVER (PARTITION BY snapshot, factor ORDER BY gain)
            + (count(*) OVER (PARTITION BY snapshot, factor, gain) - 1) / 2 AS gain_rank
    FROM valued WHERE gain IS NOT NULL
), results AS (
    SELECT snapshot, factor, count(*) AS n, avg(gain) AS mean_return,
        avg(gain) FILTER (place <= n // 5) AS cheap_return, avg(gain) FILTER (place > n - n // 5) AS dear_return,
        CASE WHEN min(ratio_rank) < max(ratio_rank) AND min(gain_rank) < max(gain_rank)
            THEN round(corr(ratio_rank, gain_rank), 6) END AS rank_correlation
    FROM ranked GROUP BY snapshot, factor
)
SELECT g.snapshot, g.factor, coalesce(r.n, 0) AS n,
    (SELECT count(*) FROM valued v WHERE v.snapshot = g.snapshot AND v.factor = g.factor AND v.gain IS NULL) AS n_lost,
    r.mean_return, r.cheap_return, r.dear_return, r.rank_correlation
FROM grid g LEFT JOIN results r ON r.snapshot = g.snapshot AND r.factor = g.factor
