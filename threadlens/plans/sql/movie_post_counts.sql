-- uses: cleaned_threads
WITH texts AS (SELECT DISTINCT content, is_movie FROM cleaned_threads)
SELECT flag AS is_movie, count(texts.is_movie) AS n_posts
FROM (VALUES (0), (1)) AS flags(flag) LEFT JOIN texts ON flag = texts.is_movie
GROUP BY flag
