-- Stocks ranked on all four factors, their rank sum and its average rank.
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
),
snaps AS (
    SELECT DISTINCT snapshot, timezone('Asia/Seoul', strptime(snapshot, '%Y%m%d%H%M')) AS start FROM universe
), win AS (
    SELECT snapshot, start, lead(start) OVER (ORDER BY start) AS stop FROM snaps
),
qp AS (
    SELECT seq, CASE WHEN length(code) >= 6 THEN code ELSE lpad(code, 6, '0') END AS code, ts,
        CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN abs(TRY_CAST(t AS BIGINT)) END AS price
    FROM (SELECT *, regexp_replace(raw_price, '^\s+|\s+$', '', 'g') AS t FROM quotes)
), tagged AS (
    SELECT w.snapshot, q.* FROM qp q JOIN win w ON q.ts >= w.start AND (w.stop IS NULL OR q.ts < w.stop)
    WHERE q.price IS NOT NULL
), qagg AS (
    SELECT snapshot, code, arg_min(price, (ts, seq)) AS first_price, arg_max(price, (ts, seq)) AS last_price
    FROM tagged GROUP BY ALL
), refreshed AS (
    SELECT u.*, coalesce(a.first_price, u.price) AS first_price, coalesce(a.last_price, u.price) AS last_price
    FROM universe u LEFT JOIN qagg a USING (snapshot, code)
),
ratios AS (
    SELECT snapshot, code, name, first_price AS price, last_price,
        CASE WHEN eps <> 0 THEN first_price / eps END AS per,
        CASE WHEN bps <> 0 THEN first_price / bps END AS pbr,
        CASE WHEN cfps <> 0 THEN first_price / cfps END AS pcr,
        CASE WHEN sps <> 0 THEN first_price / sps END AS psr
    FROM refreshed
),
long AS (
    SELECT snapshot, code, name, last_price, 'per' AS factor, per AS ratio FROM ratios
    UNION ALL SELECT snapshot, code, name, last_price, 'pbr', pbr FROM ratios
    UNION ALL SELECT snapshot, code, name, last_price, 'pcr', pcr FROM ratios
    UNION ALL SELECT snapshot, code, name, last_price, 'psr', psr FROM ratios
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY snapshot, factor ORDER BY ratio) AS pos
    FROM long WHERE ratio IS NOT NULL AND NOT isnan(ratio) AND ratio > 0
), ranks AS (
    SELECT snapshot, code, name, last_price, factor, ratio,
        avg(pos) OVER (PARTITION BY snapshot, factor, ratio) AS rank
    FROM numbered
),
combined AS (
    SELECT snapshot, code, any_value(name) AS name, any_value(last_price) AS last_price,
        max(CASE WHEN factor = 'per' THEN ratio END) AS per,
        max(CASE WHEN factor = 'pbr' THEN ratio END) AS pbr,
        max(CASE WHEN factor = 'pcr' THEN ratio END) AS pcr,
        max(CASE WHEN factor = 'psr' THEN ratio END) AS psr,
        max(CASE WHEN factor = 'per' THEN rank END) AS rank_per,
        max(CASE WHEN factor = 'pbr' THEN rank END) AS rank_pbr,
        max(CASE WHEN factor = 'pcr' THEN rank END) AS rank_pcr,
        max(CASE WHEN factor = 'psr' THEN rank END) AS rank_psr
    FROM ranks GROUP BY snapshot, code HAVING count(*) = 4
), summed AS (
    SELECT *, rank_per + rank_pbr + rank_pcr + rank_psr AS rank_sum,
        row_number() OVER (PARTITION BY snapshot ORDER BY rank_per + rank_pbr + rank_pcr + rank_psr) AS pos
    FROM combined
), ranking AS (
    SELECT *, avg(pos) OVER (PARTITION BY snapshot, rank_sum) AS rank_total FROM summed
)
SELECT snapshot, code, name, per, pbr, pcr, psr, rank_per, rank_pbr, rank_pcr, rank_psr, rank_sum, rank_total FROM ranking
