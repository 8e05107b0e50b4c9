-- Selects from "untagged", and adds the keywords of its "title" and "desc".
SELECT *,
       [term FOR term IN terms
        IF contains(lower(coalesce(title, '') || ' ' || coalesce("desc", '')), term)]
           AS relevant_keywords
FROM (
    SELECT *, (SELECT coalesce(list_sort(list(DISTINCT lower(term))), [])
               FROM keyword_lexicon WHERE term <> '') AS terms
    FROM untagged
)
