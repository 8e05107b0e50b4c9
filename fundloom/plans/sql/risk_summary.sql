-- uses: return_features
WITH priced AS (
    SELECT *, year(date)::INT AS year,
           max(adj_close) OVER (PARTITION BY ticker, year(date) ORDER BY date) AS peak
    FROM return_features WHERE adj_close > 0
), years AS (
    SELECT ticker, year, count(log_ret_1d) AS n_returns,
           arg_max(adj_close, date) / arg_min(adj_close, date) - 1 AS total_return,
           min(adj_close / peak - 1) AS max_drawdown,
           stddev_samp(log_ret_1d) * sqrt(252) AS volatility,
           list(log_ret_1d ORDER BY log_ret_1d NULLS LAST)[:(count(log_ret_1d) + 19) // 20] AS tail
    FROM priced GROUP BY ticker, year
)
SELECT * EXCLUDE (tail), list_max(tail) AS value_at_risk, list_avg(tail) AS shortfall FROM years
