-- uses: silver_calendar
WITH wanted(check_name, key) AS (
    SELECT 'trade_user', usuario_id::VARCHAR FROM bronze_trades
    UNION ALL SELECT 'trade_date', data_movimentacao::VARCHAR FROM bronze_trades
    UNION ALL SELECT 'trade_asset', ticker FROM bronze_trades
    UNION ALL SELECT 'trade_indicator', data_movimentacao || ticker FROM bronze_trades
    UNION ALL SELECT 'fundamentals_quote', _extracted_date::DATE || papel FROM bronze_fundamentals
), present(check_name, key, found) AS (
    SELECT 'trade_user', id::VARCHAR, true FROM bronze_users
    UNION SELECT 'trade_date', data::VARCHAR, true FROM silver_calendar
    UNION SELECT 'trade_asset', stock, true FROM bronze_quotes
    UNION SELECT 'trade_indicator', _extracted_date::DATE || papel, true FROM bronze_fundamentals
    UNION SELECT 'fundamentals_quote', _extracted_date::DATE || stock, true FROM bronze_quotes
)
SELECT check_name, count(wanted.check_name) AS checked, checked - count(key) AS null_keys,
       count(key) FILTER (found IS NULL) AS unmatched,
       count(DISTINCT key) FILTER (found IS NULL) AS unmatched_keys
FROM unnest(['trade_user', 'trade_date', 'trade_asset', 'trade_indicator', 'fundamentals_quote'])
    AS checks(check_name)
LEFT JOIN wanted USING (check_name)
LEFT JOIN present USING (check_name, key)
GROUP BY check_name
