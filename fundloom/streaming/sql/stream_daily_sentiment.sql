-- uses: build_daily_sentiment
SELECT * FROM build_daily_sentiment
