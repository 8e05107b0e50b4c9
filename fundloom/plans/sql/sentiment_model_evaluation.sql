WITH unscored AS (
    SELECT *, description AS "desc" FROM labeled_headlines WHERE label IS NOT NULL
), scored AS (
    SELECT *, [finbert_negative, finbert_neutral, finbert_positive] AS chances
    FROM ($with_word_scores)
), decisions AS (
    SELECT 'label_rule' AS decision, label, finbert_label AS predicted FROM scored
    UNION ALL
    SELECT 'most_probable', label,
           CASE WHEN list_sort(chances)[2] = list_max(chances) THEN 0
                ELSE list_position(chances, list_max(chances)) - 2 END
    FROM scored
)
SELECT *, count(*) AS n_headlines,
       count(*) / sum(count(*)) OVER (PARTITION BY decision, label) AS share_of_label,
       count(*) / sum(count(*)) OVER (PARTITION BY decision, predicted) AS share_of_predicted
FROM decisions GROUP BY decision, label, predicted
