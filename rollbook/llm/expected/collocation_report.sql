WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), starts AS (
    SELECT lang, words, unnest(generate_series(1, len(words))) AS start
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
), counts AS MATERIALIZED (
    SELECT lang, words[start:start + size - 1] AS words, count(*) AS f
    FROM starts, (VALUES (1), (2), (3)) sizes(size)
    WHERE start + size - 1 <= len(words)
    GROUP BY ALL
), cuts AS (
    SELECT whole.lang, whole.words, whole.f AS a, head.f AS l, tail.f AS r, cut,
           (1000000::HUGEINT * whole.f * whole.f // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS cut FROM counts WHERE f >= 10) whole
    JOIN counts head ON head.lang = whole.lang AND head.words = whole.words[:cut]
    JOIN counts tail ON tail.lang = whole.lang AND tail.words = whole.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, cut) = 1
), held AS (
    SELECT lang, unnest([words[1:2], words[2:3]]) AS words, f FROM counts WHERE len(words) = 3 AND f >= 10
), kept AS (
    SELECT lang, array_to_string(words, ' ') AS phrase, a, l, r, score
    FROM cuts ANTI JOIN held ON held.lang = cuts.lang AND held.words = cuts.words AND 100 * held.f >= 50 * cuts.a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM kept JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
