-- The landed fundamentals, with each percent text as a plain decimal text, or null if unreadable.
SELECT * EXCLUDE (papel, divyield, mrg_ebit, mrg_liq, roic, roe, cresc_rec5a),
       papel AS ticker,
       _extracted_date::DATE AS day,
       nullif(replace(regexp_extract(
           regexp_replace(COLUMNS('^(divyield|mrg_ebit|mrg_liq|roic|roe|cresc_rec5a)$'), '[.%]', '',
                          'g'),
           '^ *([+-]?[0-9]+(,[0-9]+)?) *$', 1), ',', '.'), '') AS "\1"
FROM bronze_fundamentals
