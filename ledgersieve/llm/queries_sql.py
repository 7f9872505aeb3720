"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

TOP_COLLOCATIONS = rf"""
WITH pieces AS MATERIALIZED (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT lang, unnest(regexp_split_to_array({_LOWERCASE_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')) AS piece FROM documents)
),
frequent AS MATERIALIZED (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM (
        SELECT lang, unnest([list_aggregate(words[i + 1:i + size], 'string_agg', ' ')
                             FOR i IN range(len(words) - size + 1)]) AS phrase
        FROM pieces, range(1, 6) sizes(size)
    )
    GROUP BY lang, phrase HAVING f >= 100
),
absorbed AS (
    SELECT lang, words[i:j] AS words, f AS longer
    FROM frequent, range(1, 6) firsts(i), range(1, 6) lasts(j)
    WHERE i < j AND j <= len(frequent.words) AND j - i + 1 < len(frequent.words)
),
cuts AS (
    SELECT c.*, unnest(range(1, len(c.words))) AS k
    FROM frequent c ANTI JOIN absorbed b ON b.lang = c.lang AND b.words = c.words AND b.longer >= c.f
),
scored AS (
    SELECT c.lang, c.phrase, c.f AS a, head.f AS l, tail.f AS r, n, (1000::HUGEINT * a * n // (l::HUGEINT * r)) AS score
    FROM cuts c
    JOIN frequent head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN frequent tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) totals ON totals.lang = c.lang
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n,
       score::BIGINT AS score
FROM scored QUALIFY rank <= 2000
"""
