-- uses: prices
SELECT trade.line_id, usuario_id, trade.ticker,
       quantidade::BIGINT * CASE tipo_negociacao WHEN 'venda' THEN -1 ELSE 1 END AS quantidade,
       day AS price_day, close, (data_movimentacao - day)::INT AS age_days,
       close * trade.quantidade AS valor_total
FROM bronze_trades AS trade
ASOF LEFT JOIN prices ON prices.ticker = trade.ticker AND data_movimentacao >= day
