-- uses: moves
WITH summed AS (
    SELECT *, sum(greatest(change, 0)) OVER ledger AS bought,
           sum(greatest(-change, 0)) OVER ledger AS sold
    FROM moves
    WINDOW ledger AS (PARTITION BY usuario_id, ticker ORDER BY day, line_id)
), covered AS (
    SELECT *, sold - greatest(max(sold - bought) OVER ledger, 0) AS taken
    FROM summed
    WINDOW ledger AS (PARTITION BY usuario_id, ticker ORDER BY day, line_id)
), sales AS (
    SELECT *, lag(taken, 1, 0) OVER (PARTITION BY usuario_id, ticker ORDER BY day, line_id)
               AS taken_before
    FROM covered
    WHERE is_sale
)
SELECT sale.line_id AS sale_line_id, lot.line_id AS buy_line_id, usuario_id, ticker,
       (least(taken, lot.bought) - greatest(taken_before, lot.bought - lot.shares))::BIGINT
           AS quantity,
       (sale.day - lot.day)::INT AS holding_days
FROM sales AS sale JOIN summed AS lot USING (usuario_id, ticker)
WHERE NOT lot.is_sale AND quantity > 0
