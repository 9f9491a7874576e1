-- uses: silver_calendar
SELECT year(data_movimentacao) AS ano, quarter(data_movimentacao) AS trimestre, tipo_ativo,
       count(*) AS trades, count(DISTINCT usuario_id) AS users, count(DISTINCT ticker) AS tickers,
       coalesce(sum(quantidade::BIGINT * CASE tipo_negociacao WHEN 'venda' THEN -1 ELSE 1 END),
                0)::BIGINT
           AS net_quantity
FROM bronze_trades
WHERE COLUMNS('^tipo_') IS NOT NULL AND data_movimentacao IN (SELECT data FROM silver_calendar)
GROUP BY ALL
