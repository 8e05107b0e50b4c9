-- uses: clean_bars
WITH months AS (
    SELECT ticker, date_trunc('month', date)::DATE AS month,
           arg_min(open, date) AS open, max(high) AS high, min(low) AS low,
           arg_max(close, date) AS close, arg_max(adj_close, date) AS adj_close,
           sum(volume) AS volume, count(adj_close) AS n_priced
    FROM clean_bars GROUP BY ALL
)
SELECT months.*, months.adj_close / nullif(earlier.adj_close, 0) - 1 AS ret_1m
FROM months
LEFT JOIN months AS earlier
    ON earlier.ticker = months.ticker AND earlier.month + INTERVAL 1 MONTH = months.month
