"""Reference DuckDB SQL that the tests use to verify the results of selected queries."""

_LOWERCASE_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = rf"regexp_extract_all({_LOWERCASE_SQL}, '[^\x20\x09-\x0D]+')"

EXACT_DEDUP_SQL = f"""
WITH lowered AS (SELECT doc_id, {_LOWERCASE_SQL} AS text FROM documents)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM lowered
WINDOW equal AS (PARTITION BY text)
"""

NEAR_DEDUP_SQL = f"""
WITH RECURSIVE
    worded AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(
            range(1, greatest(len(words) - 3, 1) + 1),
            lambda i: array_to_string(words[i:i + 3], ' ')
        )) AS shingle
        FROM worded
        WHERE len(words) > 0
    ),
    sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
    shared AS (
        SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
        FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY ALL
    ),
    links AS (
        SELECT a, b
        FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)
    ),
    reachable(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT doc_id, b FROM reachable JOIN links ON a = other
    )
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id,
    doc_id = component_id AS kept
FROM reachable LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""

# The counting stage of language-model scoring. Requires a `held_out` column in `documents`.
# The end token is represented by a space, which cannot collide with a word.
UNIGRAM_SCORES_SQL = f"""
WITH
    tokens AS (SELECT doc_id, held_out, unnest(list_append({_WORDS_SQL}, ' ')) AS token FROM documents),
    counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known,
    (SELECT coalesce(sum(c), 0) FROM counts)::BIGINT AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (SELECT coalesce(sum(c + 1), 0) + 1 FROM counts)))
        AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

# Template parameters: `top` and `min_count`.
COLLOCATIONS_TEMPLATE = rf"""
WITH
    pieces AS (
        SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
        FROM (
            SELECT coalesce(lang, 'und') AS lang,
                unnest(regexp_split_to_array({_LOWERCASE_SQL}, '[.,;:!?\x0A-\x0D]')) AS piece
            FROM documents
        )
    ),
    counts AS (
        SELECT lang, phrase, size, count(*) AS f
        FROM (
            SELECT lang, size, unnest(list_transform(
                range(1, len(words) - size + 2),
                lambda i: array_to_string(words[i:i + size - 1], ' ')
            )) AS phrase
            FROM pieces, range(1, 6) sizes(size)
        )
        GROUP BY ALL
    ),
    totals AS (SELECT lang, sum(f) AS n FROM counts WHERE size = 1 GROUP BY lang),
    frequent AS (SELECT *, string_split(phrase, ' ') AS words FROM counts WHERE f >= {{min_count}}),
    cuts AS (
        SELECT c.lang, c.phrase, c.f AS a, x.f AS l, y.f AS r, n,
            1000 * n * c.f // (x.f::HUGEINT * y.f) AS score
        FROM (SELECT *, unnest(range(1, size)) AS k FROM frequent) c
        JOIN frequent x ON x.lang = c.lang AND x.words = c.words[:k]
        JOIN frequent y ON y.lang = c.lang AND y.words = c.words[k + 1:]
        JOIN totals t ON t.lang = c.lang
        QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
    )
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n::BIGINT AS n, score::BIGINT AS score
FROM cuts c
WHERE NOT EXISTS (
    SELECT 1 FROM frequent longer
    WHERE longer.lang = c.lang AND longer.f >= c.a AND longer.phrase <> c.phrase
        AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' ')
)
QUALIFY rank <= {{top}}
"""

COLLOCATIONS_SQL = COLLOCATIONS_TEMPLATE.format(top=2000, min_count=100)
