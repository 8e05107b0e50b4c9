-- Selects from "prices", a table of bars with their returns.
WITH frames AS (
    SELECT *,
           last_value(adj_close IGNORE NULLS) OVER series AS price,
           CASE WHEN count(adj_close) OVER w10 = 10 THEN avg(adj_close) OVER w10 END AS sma_10,
           CASE WHEN count(adj_close) OVER w20 = 20 THEN avg(adj_close) OVER w20 END AS sma_20,
           CASE WHEN count(adj_close) OVER w50 = 50 THEN avg(adj_close) OVER w50 END AS sma_50,
           CASE WHEN count(adj_close) OVER w200 = 200 THEN avg(adj_close) OVER w200 END AS sma_200,
           CASE WHEN count(log_ret_1d) OVER w10 = 10
                THEN stddev_samp(log_ret_1d) OVER w10 * sqrt(252) END AS vol_10d,
           CASE WHEN count(log_ret_1d) OVER w60 = 60
                THEN stddev_samp(log_ret_1d) OVER w60 * sqrt(252) END AS vol_60d,
           CASE WHEN count(adj_close) OVER w60 >= 20 THEN max(adj_close) OVER w60 END AS peak,
           CASE WHEN count(volume) OVER w20 >= 5 THEN avg(volume) OVER w20 END AS vol_ma_20,
           CASE WHEN count(volume) OVER w60 >= 10 THEN avg(volume) OVER w60 END AS vol_ma_60,
           CASE WHEN min(volume) OVER w20 < max(volume) OVER w20
                THEN stddev_samp(volume) OVER w20 END AS deviation_20,
           CASE WHEN min(volume) OVER w60 < max(volume) OVER w60
                THEN stddev_samp(volume) OVER w60 END AS deviation_60,
           CASE WHEN count(adj_close) OVER w20 = 20 THEN max(adj_close) OVER w20 END AS top,
           CASE WHEN count(adj_close) OVER w20 = 20 THEN min(adj_close) OVER w20 END AS bottom
    FROM prices
    WINDOW series AS (PARTITION BY ticker ORDER BY date),
           w10 AS (series ROWS 9 PRECEDING), w20 AS (series ROWS 19 PRECEDING),
           w50 AS (series ROWS 49 PRECEDING), w60 AS (series ROWS 59 PRECEDING),
           w200 AS (series ROWS 199 PRECEDING)
)
SELECT date, ticker, open, high, low, close, adj_close, volume,
       ret_1d, log_ret_1d, ret_fwd_1d, ret_fwd_5d, vol_20d, sma_10, sma_20, sma_50, sma_200,
       (sma_20 - sma_50 > 1e-12 * abs(sma_50) IS TRUE)::BIGINT AS trend_20_50_up,
       (sma_50 - sma_200 > 1e-12 * abs(sma_200) IS TRUE)::BIGINT AS trend_50_200_up,
       price / nullif(lag(price, 5) OVER series, 0) - 1 AS mom_5,
       price / nullif(lag(price, 20) OVER series, 0) - 1 AS mom_20,
       price / nullif(lag(price, 60) OVER series, 0) - 1 AS mom_60,
       vol_10d, vol_60d,
       adj_close / nullif(peak, 0) - 1 AS dd_60d,
       vol_ma_20, vol_ma_60,
       (volume - vol_ma_20) / deviation_20 AS vol_z_20,
       (volume - vol_ma_60) / deviation_60 AS vol_z_60,
       adj_close * volume AS dollar_vol,
       adj_close / nullif(top, 0) - 1 AS dist_to_20d_high,
       adj_close / nullif(bottom, 0) - 1 AS dist_to_20d_low,
       (adj_close >= top IS TRUE)::BIGINT AS breakout_20d_high,
       (adj_close <= bottom IS TRUE)::BIGINT AS breakdown_20d_low
FROM frames
WINDOW series AS (PARTITION BY ticker ORDER BY date)
