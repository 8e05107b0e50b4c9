-- uses: clean_bars
SELECT row_number() OVER (ORDER BY ticker, date) AS row_pos, * FROM clean_bars
