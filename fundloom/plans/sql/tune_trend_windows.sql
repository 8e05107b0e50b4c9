-- uses: clean_bars
WITH scored AS (
    SELECT
        ticker, date, ln(adj_close / lag(adj_close) OVER w) AS gain,
        list(adj_close) OVER (w ROWS BETWEEN 200 PRECEDING AND 1 PRECEDING) AS earlier
    FROM clean_bars
    WHERE adj_close > 0
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
    QUALIFY row_number() OVER w > 200
), means AS (
    SELECT ticker, date, gain, n::INTEGER AS n, list_avg(earlier[-n:]) AS mean
    FROM scored, range(10, 201, 10) AS lengths(n)
), monthly AS (
    SELECT
        ticker, date_trunc('month', date)::DATE AS month, f.n AS fast, s.n AS slow,
        count(*) AS n_rows, sum(f.gain) AS held,
        sum(CASE WHEN f.mean - s.mean > 1e-12 * f.mean THEN f.gain ELSE 0 END) AS earned
    FROM means AS f JOIN means AS s USING (ticker, date)
    WHERE f.n < s.n
    GROUP BY ALL
), trained AS (
    SELECT
        *, sum(n_rows) OVER past AS n_train, sum(earned) OVER past AS learnt,
        max(earned) FILTER (fast = 20 AND slow = 50) OVER (PARTITION BY ticker, month) AS usual
    FROM monthly
    WINDOW past AS (
        PARTITION BY ticker, fast, slow ORDER BY month
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), tied AS (
    SELECT * FROM trained
    WHERE n_train >= 60
    QUALIFY learnt >= max(learnt) OVER (PARTITION BY ticker, month) - 1e-9
)
SELECT
    ticker, month, fast, slow, n_train::BIGINT AS n_train,
    IF(abs(learnt) <= 1e-12, 0, learnt) AS train_return,
    IF(abs(earned) <= 1e-12, 0, earned) AS test_return,
    IF(abs(usual) <= 1e-12, 0, usual) AS default_return,
    IF(abs(held) <= 1e-12, 0, held) AS hold_return
FROM tied
QUALIFY row_number() OVER (PARTITION BY ticker, month ORDER BY slow, fast) = 1
