-- uses: readable_fundamentals
SELECT * REPLACE (divyield::DOUBLE / 100 AS divyield, roic::DOUBLE / 100 AS roic,
                  roe::DOUBLE / 100 AS roe, cresc_rec5a::DOUBLE / 100 AS cresc_rec5a)
FROM readable_fundamentals
WHERE ticker IS NOT NULL
QUALIFY line_id = min(line_id) OVER (PARTITION BY ticker, day)
