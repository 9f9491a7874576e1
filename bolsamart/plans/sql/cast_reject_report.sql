SELECT 'fundamentals' AS source, line_id, column_name, _extracted_date::DATE AS day,
       papel AS ticker, raw_value
FROM bronze_fundamentals
UNPIVOT (raw_value FOR column_name IN (divyield, mrg_ebit, mrg_liq, roic, roe, cresc_rec5a))
WHERE NOT regexp_full_match(regexp_replace(raw_value, '[.%]', '', 'g'), ' *[+-]?[0-9]+(,[0-9]+)? *')
UNION ALL
SELECT 'quotes', line_id, 'volume', _extracted_date::DATE, stock, volume::VARCHAR
FROM bronze_quotes
WHERE volume IS NOT NULL AND TRY_CAST(volume AS INT) IS NULL
