-- uses: scored_hits
WITH bars AS (SELECT ticker, date, timezone('UTC', date + TIME '21:00') AS cutoff FROM daily_bars),
fetches AS (
    SELECT ticker, fetched_at, max(hit_id) AS last_hit_id, arg_max(net, hit_id) AS last_net
    FROM scored_hits GROUP BY ticker, fetched_at
), recent AS (
    SELECT bars.*, count(net) AS n_72h, avg(net) AS net_72h
    FROM (SELECT *, cutoff - INTERVAL 72 HOURS AS opening FROM bars) AS bars
    LEFT JOIN scored_hits AS hit
        ON hit.ticker = bars.ticker AND fetched_at > opening AND fetched_at <= cutoff
    GROUP BY ALL
)
SELECT recent.ticker, date, last_hit_id, fetched_at AS last_fetched_at, last_net, n_72h, net_72h
FROM recent ASOF LEFT JOIN fetches ON recent.ticker = fetches.ticker AND cutoff >= fetched_at
