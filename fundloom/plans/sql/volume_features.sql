-- uses: build_technical_features
SELECT ticker, date, vol_ma_20, vol_ma_60, vol_z_20, vol_z_60, dollar_vol
FROM build_technical_features
