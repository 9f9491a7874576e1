-- uses: moves, screened_days
WITH valued AS (
    SELECT year(day)::INT AS y, month(day)::INT AS m, coalesce(tipo_ativo, 'unknown') AS kind,
           usuario_id, is_sale, CASE WHEN price > 0 THEN price * shares END AS value
    FROM moves LEFT JOIN screened_days USING (ticker, day)
)
SELECT (3 - grouping(y) - grouping(m) - grouping(kind))::INT AS level, coalesce(y, 0) AS ano,
       coalesce(m, 0) AS mes, coalesce(kind, '*') AS tipo_ativo, count(*) AS trades,
       count(value) AS priced, count(DISTINCT usuario_id) AS users,
       coalesce(sum(value) FILTER (NOT is_sale), 0) AS bought,
       coalesce(sum(value) FILTER (is_sale), 0) AS sold
FROM valued
GROUP BY ROLLUP (y, m, kind)
HAVING trades > 0
