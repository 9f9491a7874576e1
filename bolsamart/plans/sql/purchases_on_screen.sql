-- uses: screened_days
SELECT usuario_id, count(*) AS purchases, count(passes) AS covered,
       count(*) FILTER (passes) AS on_screen, on_screen / nullif(covered, 0) AS share
FROM bronze_trades AS trade
LEFT JOIN screened_days AS snapshot ON snapshot.ticker = trade.ticker AND day = data_movimentacao
WHERE quantidade > 0 AND tipo_negociacao IS DISTINCT FROM 'venda'
GROUP BY usuario_id
