-- Porter's algorithm on each distinct token of the table tokens. A y that is a consonant is written Y meanwhile.
WITH marked AS MATERIALIZED (
    SELECT token, regexp_replace(regexp_replace(token, '^y', 'Y'), '([aeiouy])y', '\1Y', 'g') AS w
    FROM (SELECT DISTINCT token FROM tokens)
), singular AS MATERIALIZED (
    SELECT token, regexp_replace(w, '(ss|i)es$|([^s])s$', '\1\2') AS w FROM marked
), uninflected AS MATERIALIZED (
    SELECT token, CASE
        WHEN w LIKE '%eed' THEN if(regexp_matches(w[:-4], '[aeiouy][^aeiouy]'), w[:-2], w)
        WHEN base = w OR NOT regexp_matches(base, '[aeiouy]') THEN w
        WHEN regexp_matches(base, '(at|bl|iz)$|^[^aeiouy]+[aeiouy][^aeiouywxY]$') THEN base || 'e'
        WHEN lower(base[-1]) = lower(base[-2]) AND NOT regexp_matches(base, '[aeiouylsz]$') THEN base[:-2]
        ELSE base END AS w
    FROM (SELECT *, regexp_replace(w, '(ed|ing)$', '') AS base FROM singular)
), without_y AS MATERIALIZED (
    SELECT token, regexp_replace(w, '([aeiouy].*)[yY]$', '\1i') AS w FROM uninflected
), replacements (step, suffix, replacement) AS (
    VALUES (2, 'ational', 'ate'), (2, 'tional', 'tion'), (2, 'enci', 'ence'), (2, 'anci', 'ance'), (2, 'izer', 'ize'),
        (2, 'bli', 'ble'), (2, 'alli', 'al'), (2, 'entli', 'ent'), (2, 'eli', 'e'), (2, 'ousli', 'ous'),
        (2, 'ization', 'ize'), (2, 'ation', 'ate'), (2, 'ator', 'ate'), (2, 'alism', 'al'), (2, 'iveness', 'ive'),
        (2, 'fulness', 'ful'), (2, 'ousness', 'ous'), (2, 'aliti', 'al'), (2, 'iviti', 'ive'), (2, 'biliti', 'ble'),
        (2, 'logi', 'log'), (3, 'icate', 'ic'), (3, 'ative', ''), (3, 'alize', 'al'), (3, 'iciti', 'ic'),
        (3, 'ical', 'ic'), (3, 'ful', ''), (3, 'ness', '')
), step2 AS MATERIALIZED (
    SELECT token, if(regexp_matches(left(w, -length(suffix)), '[aeiouy][^aeiouy]'), left(w, -length(suffix)) || replacement, w) AS w
    FROM without_y LEFT JOIN replacements ON step = 2 AND ends_with(w, suffix)
    QUALIFY row_number() OVER (PARTITION BY token ORDER BY length(suffix) DESC) = 1
), step3 AS MATERIALIZED (
    SELECT token, if(regexp_matches(left(w, -length(suffix)), '[aeiouy][^aeiouy]'), left(w, -length(suffix)) || replacement, w) AS w
    FROM step2 LEFT JOIN replacements ON step = 3 AND ends_with(w, suffix)
), step4 AS MATERIALIZED (
    SELECT token, if(regexp_matches(base, '[aeiouy][^aeiouy].*[aeiouy][^aeiouy]'), base, w) AS w
    FROM (SELECT *, regexp_replace(
        w, '(?:al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|([st])ion|ou|ism|ate|iti|ous|ive|ize)$', '\1') AS base
        FROM step3)
), step5 AS MATERIALIZED (
    SELECT token, if(regexp_matches(w, '[aeiouy][^aeiouy].*e$')
        AND NOT regexp_matches(w, '^[^aeiouy]+[aeiouy][^aeiouywxY]e$'), w[:-2], w) AS w
    FROM step4
)
SELECT token, CASE
    WHEN length(token) < 3 THEN token
    WHEN w LIKE '%ll' AND regexp_matches(w, '[aeiouy][^aeiouy].*[aeiouy][^aeiouy]') THEN replace(w[:-2], 'Y', 'y')
    ELSE replace(w, 'Y', 'y') END AS w
FROM step5
