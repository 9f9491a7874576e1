-- uses: first_fundamentals, first_quotes
SELECT ticker, day, cotacao, close, cotacao / nullif(close, 0) AS ratio
FROM first_fundamentals JOIN first_quotes USING (ticker, day)
WHERE 100 * abs(round(cotacao * 100) - round(close * 100)) > abs(round(close * 100))
