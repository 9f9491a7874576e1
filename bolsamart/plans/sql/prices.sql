-- uses: first_quotes
SELECT * FROM first_quotes WHERE close > 0
