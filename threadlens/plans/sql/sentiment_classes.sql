-- The classes, each with its place in a list of probabilities.
SELECT * FROM (VALUES (1, 'negative'), (2, 'neutral'), (3, 'positive')) AS classes(place, class)
