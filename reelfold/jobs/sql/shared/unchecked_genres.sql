-- The document of every genre, valid or not, and whether a full load reads it.
SELECT id, name, description,
    {'outcome': if(name IS NULL, 'rejected', 'loaded'), 'read': modified IS NOT NULL, 'genre': modified} AS state
FROM genre
