-- Selects from "bars", whose "step" orders each ticker's rows.
WITH filled AS (
    SELECT *,
           last_value(adj_close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY step) AS price,
           CASE WHEN adj_close > 0 THEN ln(adj_close) END AS log_price
    FROM bars
), daily AS (
    SELECT *,
           price / nullif(lag(price) OVER series, 0) - 1 AS ret_1d,
           log_price - lag(log_price) OVER series AS log_ret_1d
    FROM filled
    WINDOW series AS (PARTITION BY ticker ORDER BY step)
)
SELECT date, ticker, open, high, low, close, adj_close, volume, ret_1d, log_ret_1d,
       lead(ret_1d) OVER series AS ret_fwd_1d,
       lead(price, 5) OVER series / nullif(price, 0) - 1 AS ret_fwd_5d,
       CASE WHEN count(log_ret_1d) OVER w20 = 20
            THEN stddev_samp(log_ret_1d) OVER w20 * sqrt(252) END AS vol_20d
FROM daily
WINDOW series AS (PARTITION BY ticker ORDER BY step), w20 AS (series ROWS 19 PRECEDING)
