-- uses: kept_quotes
SELECT rank() OVER (ORDER BY day, run_no, line_id) AS id, ticker, name, close::FLOAT AS close,
       change::FLOAT AS change, volume, market_cap::FLOAT AS market_cap, logo, sector, type,
       day AS extracted_date
FROM kept_quotes
