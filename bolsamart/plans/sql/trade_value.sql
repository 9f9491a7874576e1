-- uses: gold_fact_trades
SELECT line_id, quantidade, cotacao, valor_total
FROM gold_fact_trades
JOIN (SELECT line_id, rank() OVER (ORDER BY line_id) AS id FROM bronze_trades) USING (id)
