-- Item values of the newest period of each (snapshot, code, statement).
WITH cells AS (
    SELECT snapshot,
        CASE WHEN length(code) >= 6 THEN code ELSE lpad(code, 6, '0') END AS code,
        statement, period, item,
        CASE WHEN isnan(value) THEN NULL ELSE value END AS value
    FROM statement_cells
), newest AS (
    SELECT snapshot, code, statement, max(period) AS period FROM cells GROUP BY ALL
)
SELECT c.snapshot, c.code, c.statement, c.period, c.item, c.value
FROM cells c JOIN newest n USING (snapshot, code, statement, period)
