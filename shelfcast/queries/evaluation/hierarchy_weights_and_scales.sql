SELECT * EXCLUDE (origin)
FROM node_yardsticks
WHERE origin = 1941
