-- uses: silver_trades
WITH lines AS (
    SELECT 'bronze' AS store, usuario_id, line_id AS id FROM bronze_trades
    UNION ALL
    SELECT unnest(['silver', 'gold', 'export']), usuario_id, id FROM silver_trades),
listed AS (SELECT id FROM bronze_users WHERE id IS NOT NULL),
judged AS (
    SELECT *, EXISTS (FROM listed) AND usuario_id NOT IN (FROM listed) AS departed FROM lines)
SELECT store, usuario_id, departed, count(*) AS rows_before,
       count(*) FILTER (NOT departed) AS rows_after,
       min(id) FILTER (NOT departed) AS first_id, max(id) FILTER (NOT departed) AS last_id
FROM judged
GROUP BY ALL
