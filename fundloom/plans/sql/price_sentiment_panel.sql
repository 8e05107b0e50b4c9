-- uses: scored_hits, build_technical_features
WITH news AS (
    SELECT bar.ticker, bar.date, count(*) AS n, sum(finbert_label) AS labels,
           avg(net) AS net_sentiment
    FROM scored_hits AS hit
    ASOF JOIN daily_bars AS bar ON hit.ticker = bar.ticker AND day <= bar.date
    WHERE day >= (SELECT min(date) FROM daily_bars WHERE ticker = hit.ticker)
    GROUP BY bar.ticker, bar.date
)
SELECT ticker, date, log_ret_1d, mom_5, mom_20, vol_20d, dd_60d, vol_z_20, trend_20_50_up,
       coalesce(n, 0) AS n_news, coalesce(labels, 0)::BIGINT AS label_sum, net_sentiment,
       ret_fwd_1d, ret_fwd_5d
FROM build_technical_features LEFT JOIN news USING (ticker, date)
