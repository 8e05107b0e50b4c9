-- uses: winning_deliveries
WITH bars AS (SELECT *, date AS step FROM winning_deliveries),
     prices AS ($returns_of_bars)
SELECT ticker, date, close, count(*) OVER (PARTITION BY ticker) AS n_bars,
       ret_1d, vol_20d, sma_20, sma_50, mom_20, breakout_20d_high, breakdown_20d_low
FROM ($features_of_prices)
QUALIFY date = max(date) OVER (PARTITION BY ticker)
