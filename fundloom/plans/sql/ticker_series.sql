-- uses: build_technical_features
SELECT date, row_number() OVER (ORDER BY date) AS row_pos,
       adj_close, sma_20, sma_50, ret_1d, vol_20d
FROM build_technical_features
WHERE ticker = 'UZORVA'
