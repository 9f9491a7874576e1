SELECT rank() OVER (ORDER BY line_id) AS id, usuario_id,
       * EXCLUDE (line_id, usuario_id, _extracted_date), _extracted_date::DATE AS extracted_date
FROM bronze_trades
