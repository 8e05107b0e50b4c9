-- uses: build_technical_features
SELECT ticker, date, dist_to_20d_high, dist_to_20d_low, breakout_20d_high, breakdown_20d_low
FROM build_technical_features
