-- The current bars with their numbers of versions.
SELECT * EXCLUDE (age) FROM bar_versions WHERE age = 1
