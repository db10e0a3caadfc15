WITH f AS (
  SELECT source_file, line_no, line, string_split(line, ',') AS parts
  FROM upload_lines WHERE contains(source_file, '/ratings_')
),
t AS (
  SELECT source_file, line_no, line, len(parts)::INT AS n_fields,
         regexp_replace(parts[1], '^\s+|\s+$', '', 'g') AS f0,
         regexp_replace(parts[2], '^\s+|\s+$', '', 'g') AS f1,
         regexp_replace(parts[3], '^\s+|\s+$', '', 'g') AS f2,
         regexp_replace(parts[4], '^\s+|\s+$', '', 'g') AS f3
  FROM f
),
v AS (
  SELECT *,
    CASE WHEN regexp_full_match(f0, '[+-]?[0-9]+') THEN TRY_CAST(f0 AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS movie_id,
    CASE WHEN regexp_full_match(f2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(f2 AS DOUBLE) END AS rating,
    CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+') THEN to_timestamp(TRY_CAST(f3 AS BIGINT)) END AS rated_at,
    line IN ('userId,movieId,rating,timestamp', 'user_id,movie_id,rating') AS is_header
  FROM t
)
SELECT source_file, line_no, user_id, movie_id, rating, rated_at FROM v
WHERE NOT is_header AND n_fields >= 3 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
