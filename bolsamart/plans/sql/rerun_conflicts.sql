WITH compared AS (
    SELECT papel AS ticker, _extracted_date::DATE AS day,
           first(line ORDER BY run_no, line_id) AS earliest,
           last(line ORDER BY run_no, line_id) AS newest
    FROM bronze_fundamentals AS line
    WHERE papel IS NOT NULL
    GROUP BY ALL
)
SELECT ticker, day, earliest.run_no AS stored_run, newest.run_no AS newest_run,
       earliest.cotacao AS stored_cotacao, newest.cotacao AS newest_cotacao,
       array_to_string(list_filter(json_keys(to_json(earliest)), lambda metric:
           metric NOT IN ('line_id', 'run_no', '_extracted_date')
           AND regexp_replace(json_extract(to_json(earliest), metric), '^-0\.0$', '0.0')
               IS DISTINCT FROM regexp_replace(json_extract(to_json(newest), metric), '^-0\.0$',
                                               '0.0')),
           ',') AS changed_columns
FROM compared
WHERE stored_run < newest_run AND changed_columns != ''
