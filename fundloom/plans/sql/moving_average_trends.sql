-- uses: build_technical_features
SELECT ticker, date, sma_10, sma_20, sma_50, sma_200, trend_20_50_up, trend_50_200_up
FROM build_technical_features
