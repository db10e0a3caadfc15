WITH b AS (
  SELECT post_id, user_id, received_at, body,
         coalesce(json_valid(regexp_replace(body, ':\s*-?(NaN|Infinity)', ': null', 'g')), false)
           AND starts_with(ltrim(body), '{') AS is_object,
         regexp_extract(body, '.*"movieId"\s*:\s*("[^"]*"|[^,}\s]+)', 1) AS m_tok,
         regexp_extract(body, '.*"rating"\s*:\s*("[^"]*"|[^,}\s]+)', 1) AS r_tok
  FROM rating_posts
),
v AS (
  SELECT post_id, user_id, received_at,
         CASE WHEN is_object AND regexp_full_match(trim(m_tok, '"'), '[+-]?[0-9]+(\.0*)?') AND m_tok <> 'null'
              THEN TRY_CAST(regexp_replace(trim(m_tok, '"'), '\.0*$', '') AS BIGINT) END AS movie_id,
         CASE WHEN is_object AND regexp_full_match(trim(r_tok, '"'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(r_tok, '"') AS DOUBLE) END AS rating
  FROM b
),
acc AS (SELECT DISTINCT post_id, user_id, movie_id, rating, received_at FROM v WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND isfinite(rating))
SELECT user_id, movie_id, rating FROM ratings
UNION ALL SELECT user_id, movie_id, rating FROM acc
