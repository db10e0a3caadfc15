WITH c AS (
  SELECT source_file, line_no,
         regexp_extract(line, '^([^,]*),("(([^"]|"")*)"|([^,]*)),(.*)$', 1) AS id_field,
         regexp_extract(line, '^([^,]*),("(([^"]|"")*)"|([^,]*)),(.*)$', 2) AS title_field,
         regexp_extract(line, '^([^,]*),("(([^"]|"")*)"|([^,]*)),(.*)$', 3) AS quoted,
         regexp_extract(line, '^([^,]*),("(([^"]|"")*)"|([^,]*)),(.*)$', 6) AS genres_field
  FROM upload_lines
  WHERE contains(source_file, '/movies_') AND line <> 'movieId,title,genres'
),
p AS (
  SELECT source_file, line_no,
         CASE WHEN regexp_full_match(trim(id_field), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_field) AS BIGINT) END AS movie_id,
         nullif(CASE WHEN starts_with(title_field, '"') THEN replace(quoted, '""', '"') ELSE title_field END, '') AS title,
         CASE WHEN genres_field IN ('', '(no genres listed)') THEN []::VARCHAR[] ELSE string_split(genres_field, '|') END AS genres
  FROM c
)
SELECT source_file, line_no, movie_id, title, genres FROM p
