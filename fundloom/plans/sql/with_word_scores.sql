-- Selects from "unscored", and adds the sentiment of its "title" and "desc".
WITH texts AS (
    SELECT *, coalesce(title, '') || ' ' || coalesce("desc", '') AS text FROM unscored
), words AS (
    SELECT text, lower(unnest(regexp_extract_all(text, '[A-Za-z0-9]+')[:128])) AS token
    FROM (SELECT DISTINCT text FROM texts)
), logits AS (
    SELECT text, sum(w_positive) AS up, sum(w_negative) AS down, sum(w_neutral) AS level
    FROM words JOIN model_weights USING (token) GROUP BY text
), odds AS (
    SELECT texts.*, regexp_full_match(text, '[\t-\r\x{85}\pZ]*') AS blank,
           coalesce(exp(up - greatest(up, down, level)), 1) AS p,
           coalesce(exp(down - greatest(up, down, level)), 1) AS n,
           coalesce(exp(level - greatest(up, down, level)), 1) AS z
    FROM texts LEFT JOIN logits USING (text)
)
SELECT * EXCLUDE (text, blank, p, n, z),
       if(blank, 0, p / (p + n + z)) AS finbert_positive,
       if(blank, 0, n / (p + n + z)) AS finbert_negative,
       if(blank, 1, z / (p + n + z)) AS finbert_neutral,
       finbert_positive - finbert_negative AS net,
       sign(net)::BIGINT AS finbert_label
FROM odds
