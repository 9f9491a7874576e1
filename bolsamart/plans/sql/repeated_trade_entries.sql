SELECT line_id, usuario_id, first(line_id) OVER entry AS original_line_id,
       rank() OVER entry AS copy_no
FROM bronze_trades
WINDOW entry AS (
    PARTITION BY usuario_id, data_movimentacao, quantidade, lower(trim(ticker, ' ')),
                 lower(trim(tipo_negociacao, ' '))
    ORDER BY line_id)
QUALIFY copy_no > 1
