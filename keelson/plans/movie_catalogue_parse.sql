-- Movie id, title, year and genres of every catalogue line.
SELECT CAST(split_part(value, '::', 1) AS INTEGER) AS movie_id,
       regexp_extract(split_part(value, '::', 2), '^(.*) \((\d{4})\)$', 1) AS title,
       CAST(regexp_extract(split_part(value, '::', 2), '^(.*) \((\d{4})\)$', 2) AS INTEGER) AS year,
       string_split(split_part(value, '::', 3), '|') AS genres
FROM movie_lines
