-- uses: readable_fundamentals
SELECT * FROM readable_fundamentals
QUALIFY ticker IS NULL OR run_no = min(run_no) OVER (PARTITION BY ticker, day)
