-- uses: build_technical_features
SELECT ticker, date, vol_10d, vol_20d, vol_60d, dd_60d FROM build_technical_features
