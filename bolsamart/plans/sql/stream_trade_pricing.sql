-- uses: first_quotes
SELECT trade.line_id, usuario_id, trade.ticker, day, close,
       quantidade::BIGINT * CASE tipo_negociacao WHEN 'venda' THEN -1 ELSE 1 END AS quantidade,
       close * trade.quantidade AS valor_total
FROM bronze_trades AS trade
JOIN first_quotes AS quote ON quote.ticker = trade.ticker AND day = data_movimentacao
