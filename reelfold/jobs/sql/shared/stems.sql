-- English stem, possessive, then the Snowball Russian algorithm on the part after the first vowel.
WITH split AS MATERIALIZED (
    SELECT token, regexp_extract(w, '^[^аеиоуыэюя]*.?') AS head, regexp_replace(w, '^[^аеиоуыэюя]*.?', '') AS tail
    FROM (SELECT token, regexp_replace(w, '[''’]s$', '') AS w FROM ($english_stems))
), candidates AS MATERIALIZED (
    SELECT *,
        regexp_replace(tail, '(?:([ая])(?:в|вши|вшись)|[иы](?:в|вши|вшись))$', '\1') AS no_gerund,
        regexp_replace(tail, 'с[яь]$', '') AS active,
        regexp_replace(active, '(ее|ие|ые|ое|ими|ыми|ей|ий|ый|ой|ем|им|ым|ом|его|ого|ему|ому|их|ых|ую|юю|ая|яя|ою|ею)$', '')
            AS no_adjective,
        regexp_replace(active, '(?:([ая])(?:ла|на|ете|йте|ли|й|л|ем|н|ло|но|ет|ют|ны|ть|ешь|нно)|ила|ыла|ена|ейте|уйте|'
            || 'ите|или|ыли|ей|уй|ил|ыл|им|ым|ен|ило|ыло|ено|ят|ует|уют|ит|ыт|ены|ить|ыть|ишь|ую|ю)$', '\1') AS no_verb
    FROM split
), bare AS MATERIALIZED (
    SELECT token, head, regexp_replace(CASE
        WHEN no_gerund <> tail THEN no_gerund
        WHEN no_adjective <> active THEN regexp_replace(no_adjective, '(?:([ая])(?:ем|нн|вш|ющ|щ)|ивш|ывш|ующ)$', '\1')
        WHEN no_verb <> active THEN no_verb
        ELSE regexp_replace(active, '(а|ев|ов|ие|ье|е|иями|ями|ами|еи|ии|и|ией|ей|ой|ий|й|иям|ям|ием|ем|ам|ом|о|у|'
            || 'ах|иях|ях|ы|ь|ию|ью|ю|ия|ья|я)$', '') END, 'и$', '') AS tail
    FROM candidates
)
SELECT token, head || regexp_replace(
    if(regexp_matches(head || tail, '([аеиоуыэюя][^аеиоуыэюя].*){2}ость?$'), regexp_replace(tail, 'ость?$', ''), tail),
    '(?:(н)н(?:ейше?)?|ейше?|ь)$', '\1') AS term
FROM bare
