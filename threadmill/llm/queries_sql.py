"""Brute-force reference implementations of the corpus queries in DuckDB SQL."""

_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

EMBEDDING_NEIGHBOURS = """
WITH usable AS (
    SELECT vec_id, min(embedding)::DOUBLE[] AS vector FROM embeddings
    WHERE vec_id IS NOT NULL AND list_bool_or([x <> 0 FOR x IN embedding])
      AND list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
    GROUP BY vec_id
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.vector, c.vector)]) AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id AND len(q.vector) = len(c.vector)
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20
"""

DOCUMENTS_WITHOUT_BOILERPLATE = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, source, text, string_split(text, chr(10)) AS parts
    FROM documents
), lines AS (
    SELECT *, regexp_replace(line, '^[ \t\r\v\f]+|[ \t\r\v\f]+$', '', 'g') AS bare
    FROM (SELECT doc, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS n FROM docs)
), boilerplate AS (
    SELECT bare, true AS removed FROM (SELECT DISTINCT bare, source FROM lines WHERE bare <> '')
    GROUP BY bare HAVING count(*) >= 5
), cleaned AS (
    SELECT doc, count(removed) AS n_removed,
           string_agg(line, chr(10) ORDER BY n) FILTER (removed IS NULL) AS rest
    FROM lines LEFT JOIN boilerplate USING (bare) GROUP BY doc
)
SELECT doc_id, if(text IS NULL, NULL, coalesce(rest, '')) AS text,
       if(text <> '', len(parts), 0) AS n_lines, coalesce(n_removed, 0) AS n_removed_lines
FROM docs LEFT JOIN cleaned USING (doc)
"""

_WORDS_SQL = rf"regexp_extract_all(coalesce({_LOWERCASE_TEXT_SQL}, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark
), windows AS (
    SELECT item_id, size, unnest([
        array_to_string(words[n : n + size - 1], ' ') FOR n IN range(1, len(words) - size + 2)
    ]) AS passage
    FROM items WHERE size > 0
), ahead AS (
    SELECT doc, start, list(word) OVER ten AS words
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs)
    WINDOW ten AS (PARTITION BY doc ORDER BY start ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING)
), runs AS (
    SELECT doc, start, array_to_string(words[1 : size], ' ') AS passage
    FROM ahead, (SELECT DISTINCT size FROM windows)
    WHERE words[1] IN (SELECT unnest(words) FROM items)
), hits AS (
    SELECT doc, count(DISTINCT word) AS n_hit, list_distinct(list(item_id::VARCHAR)) AS ids
    FROM (
        SELECT doc, item_id, unnest(range(start, start + size)) AS word
        FROM runs JOIN windows USING (passage)
    ) GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(list_sort(ids), ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc)
"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id,
           regexp_extract_all(coalesce({_LOWERCASE_TEXT_SQL}, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc, doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM (SELECT doc, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS n FROM docs)
    WINDOW five AS (PARTITION BY doc ORDER BY n ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING)
    QUALIFY n = 1 OR count(*) OVER five = 5
), members AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc) AS size FROM shingles
), sets AS (
    SELECT docs.doc_id, count(shingle) AS n_shingles
    FROM docs LEFT JOIN members USING (doc) GROUP BY doc, docs.doc_id
), links AS MATERIALIZED (
    SELECT a.doc_id AS node, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reachable(doc_id, node) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT doc_id, other FROM reachable JOIN links USING (node)
)
SELECT doc_id, n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets LEFT JOIN (
    SELECT doc_id, min(node) AS component_id FROM reachable GROUP BY doc_id
) USING (doc_id)
"""


def build_collocations_sql(
    min_count: int = 100, subsumption_percent: int = 100, k: int = 2000
) -> str:
    """Build SQL for the top ``k`` collocations per language, counting all n-grams unpruned."""
    return rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words, row_number() OVER () AS id
    FROM (SELECT coalesce(lang, 'und') AS lang,
                 unnest(regexp_split_to_array({_LOWERCASE_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)
), ahead AS MATERIALIZED (
    SELECT lang, list(word) OVER five AS words
    FROM (SELECT lang, id, unnest(words) AS word, generate_subscripts(words, 1) AS n FROM pieces)
    WINDOW five AS (PARTITION BY id ORDER BY n ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING)
), counts AS MATERIALIZED (
    SELECT lang, words[1 : size] AS words, count(*) AS f
    FROM ahead, range(1, 6) AS sizes(size) WHERE size <= len(ahead.words) GROUP BY 1, 2
), candidates AS MATERIALIZED (
    SELECT * FROM counts WHERE len(words) >= 2 AND f >= {min_count}
), contained AS (
    SELECT lang, words[head : tail] AS words, max(f) AS longer_f
    FROM candidates c, range(1, 6) AS heads(head), range(1, 6) AS tails(tail)
    WHERE head < tail AND tail <= len(c.words) AND tail - head + 1 < len(c.words) GROUP BY 1, 2
), cuts AS (
    SELECT lang, words, f AS a, unnest(range(1, len(words))) AS cut
    FROM candidates LEFT JOIN contained USING (lang, words)
    WHERE 100 * coalesce(longer_f, 0) < {subsumption_percent} * f
), scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, a, x.f AS l, y.f AS r, n,
           (1000::HUGEINT * a * n // (x.f::HUGEINT * y.f))::BIGINT AS score
    FROM cuts c JOIN (SELECT lang, count(*) AS n FROM ahead GROUP BY lang) t ON t.lang = c.lang
    JOIN counts x ON x.lang = c.lang AND x.words = c.words[1 : cut]
    JOIN counts y ON y.lang = c.lang AND y.words = c.words[cut + 1 :]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored QUALIFY rank <= {k}
"""


DOCUMENT_COLLOCATIONS = build_collocations_sql()

DOCUMENT_WORDS = rf"""
SELECT doc_id, unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[a-z\x{{C0}}-\x{{FF}}]+')) AS word
FROM documents
"""


def build_variants_sql(words_sql: str) -> str:
    """Build SQL that finds spelling variants in the ``word`` column returned by ``words_sql``."""
    return f"""
WITH RECURSIVE words AS MATERIALIZED (
    SELECT word, count(*) AS n FROM ({words_sql})
    WHERE length(word) >= 5 GROUP BY word HAVING n >= 3
), shortened AS MATERIALIZED (
    SELECT word, place, left(word, place) || substring(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
), pairs AS (
    SELECT a.word, b.word AS near FROM shortened a JOIN shortened b USING (place, rest)
    WHERE a.word <> b.word
    UNION SELECT word, rest FROM shortened UNION SELECT rest, word FROM shortened
), company AS (
    SELECT pairs.word, count(*) AS n_near, first(near ORDER BY n DESC, near) AS best,
           max(n) AS best_n
    FROM pairs JOIN words ON words.word = near GROUP BY pairs.word
), formed AS MATERIALIZED (
    SELECT word, if(best_n >= 2 * n, best, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
           if(best_n >= 2 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN company USING (word)
), roots(word, root) AS (
    SELECT word, word FROM formed WHERE form IS NULL
    UNION ALL SELECT formed.word, root FROM formed JOIN roots ON roots.word = formed.form
)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN roots USING (word)
"""


SPELLING_VARIANTS = build_variants_sql(DOCUMENT_WORDS)


def build_digests_sql(turns_table: str) -> str:
    """Build SQL that computes the digests of each conversation in ``turns_table``."""
    return rf"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
    FROM {turns_table}
), measured AS (
    SELECT *, role || chr(10) || text || chr(10) AS plain,
           if(role = 'assistant', text, '') AS learned,
           list_sum([
               len(string_split(plain, control)) - 1
               FOR control IN ['\', '<|', '|>', '<s>', '</s>', '[INST]', '[/INST]']
           ]) AS escapes
    FROM turns
)
SELECT conv_id, count(*) AS n_turns,
       sha256(string_agg(plain, '' ORDER BY turn NULLS LAST, role, text)) AS turns_sha256,
       sum(length(learned))::BIGINT AS loss_chars,
       sha256(string_agg(learned, '' ORDER BY turn NULLS LAST, role, text)) AS loss_sha256,
       sum(length('<||></s>' || plain) + escapes)::BIGINT AS formatted_chars
FROM measured GROUP BY conv_id
"""


CONVERSATION_DIGESTS = build_digests_sql("conversations")
