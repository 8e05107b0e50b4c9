-- uses: build_technical_features
WITH flags AS (
    SELECT *,
           sum(1 - value) OVER (PARTITION BY ticker, flag ORDER BY date) AS zeros_so_far,
           max(date) OVER (PARTITION BY ticker) AS last_date
    FROM (
        UNPIVOT build_technical_features
        ON trend_20_50_up, trend_50_200_up INTO NAME flag VALUE value
    )
)
SELECT ticker, flag, min(date) AS start_date, max(date) AS end_date, count(*) AS n_rows,
       arg_max(adj_close, date) / nullif(arg_min(adj_close, date), 0) - 1 AS spell_return,
       max(date) = max(last_date) AS is_open
FROM flags WHERE value = 1
GROUP BY ticker, flag, zeros_so_far
