-- uses: response_objects
WITH lists AS (
    SELECT *, from_json(object -> 'articles', '["JSON"]') AS articles
    FROM response_objects WHERE (object ->> 'status') = 'ok'
), elements AS (
    SELECT response_id, query, (generate_subscripts(articles, 1) - 1)::INT AS result_pos,
           unnest(articles) AS article
    FROM lists
), undated AS (SELECT *, article ->> 'publishedAt' AS published_at FROM elements)
SELECT response_id, result_pos, query, article ->> 'title' AS title,
       CASE WHEN json_type(article -> 'source') = 'OBJECT'
            THEN article ->> '/source/name' ELSE article ->> 'source' END
           AS media,
       date, article ->> 'description' AS "desc", article ->> 'url' AS link
FROM ($with_publication_time)
