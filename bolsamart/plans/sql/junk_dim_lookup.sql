-- uses: gold_dim_trade_types
SELECT line_id, id AS tipo_id FROM bronze_trades NATURAL LEFT JOIN gold_dim_trade_types
