-- uses: build_technical_features
SELECT ticker, date, mom_5, mom_20, mom_60 FROM build_technical_features
