SELECT *
FROM released_grid
WHERE sales IS NOT NULL
