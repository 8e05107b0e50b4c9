-- Selects from "scored".
SELECT ticker, timezone('UTC', date)::DATE AS date,
       sum(finbert_positive) AS finbert_pos_sum, sum(finbert_negative) AS finbert_neg_sum,
       sum(finbert_neutral) AS finbert_neu_sum, sum(finbert_label)::BIGINT AS finbert_label_sum,
       count(nullif(title, '')) AS n_articles
FROM scored WHERE scored.date IS NOT NULL GROUP BY 1, 2
