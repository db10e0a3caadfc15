SELECT source_file, line_no, line FROM upload_lines WHERE line NOT IN ('userId,movieId,rating,timestamp', 'user_id,movie_id,rating', 'movieId,title,genres')
