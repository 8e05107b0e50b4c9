-- uses: clean_bars
WITH priced AS (
    SELECT *, max(adj_close) OVER series AS peak,
           lag(date) OVER series AS day_before, lead(date) OVER series AS day_after
    FROM clean_bars WHERE adj_close > 0
    WINDOW series AS (PARTITION BY ticker ORDER BY date)
), runs AS (
    SELECT *, count(*) FILTER (adj_close = peak) OVER (PARTITION BY ticker ORDER BY date) AS run
    FROM priced
)
SELECT ticker, min(day_before) AS peak_date, first(date ORDER BY adj_close, date) AS trough_date,
       last(day_after ORDER BY date) AS recovery_date, min(adj_close / peak - 1) AS depth,
       count(*) AS n_rows
FROM runs WHERE adj_close < peak GROUP BY ticker, run
