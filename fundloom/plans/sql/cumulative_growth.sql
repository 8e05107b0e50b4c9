-- uses: complete_date_returns
SELECT file_id, ticker, date,
       product(1 + open) OVER series AS open_growth,
       product(1 + high) OVER series AS high_growth,
       product(1 + low) OVER series AS low_growth,
       product(1 + close) OVER series AS close_growth,
       product(1 + adj_close) OVER series AS adj_close_growth,
       product(1 + volume) OVER series AS volume_growth
FROM complete_date_returns
WINDOW series AS (PARTITION BY file_id, ticker ORDER BY date)
