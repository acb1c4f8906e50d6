"""DuckDB reference SQL for the corpus queries with exact results. Compares all candidate pairs by brute force."""

_COMPONENTS = """
reached AS (
    SELECT id, id AS other FROM members
    UNION SELECT reached.id, links.b FROM reached JOIN links ON links.a = reached.other
), described AS (
    SELECT id, min(other) AS least_id, (SELECT count(*) FROM links WHERE a = id) AS n_links FROM reached GROUP BY id
)"""

NEAR_DUPLICATE_CLASSES = rf"""
WITH RECURSIVE members AS (
    SELECT doc_id AS id, regexp_extract_all(lower(text), '\S+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT id, unnest([array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))])
    AS shingle FROM members WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles
), links AS (
    SELECT a.id AS a, b.id AS b FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.id != b.id
    GROUP BY a.id, b.id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), {_COMPONENTS}
SELECT id AS doc_id, least_id AS class_id, n_links FROM described
"""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS number, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), words AS (
    SELECT doc_id, number, len(found) AS size, unnest(found) AS word
    FROM (SELECT *, list_distinct(regexp_extract_all(line, '[^ \t\r]+')) AS found FROM lines)
), removed AS (
    SELECT DISTINCT a.doc_id, a.number, true AS gone
    FROM words a JOIN words b ON a.word = b.word
    WHERE (b.doc_id < a.doc_id OR b.doc_id = a.doc_id AND b.number < a.number)
      AND 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
    GROUP BY a.doc_id, a.number, a.size, b.doc_id, b.number, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
)
SELECT doc_id,
       CASE WHEN count(line) > 0 THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') END
       AS text, count(line)::INTEGER AS n_lines, count(gone)::INTEGER AS n_removed
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, number) GROUP BY doc_id
"""

EMBEDDING_COMPONENTS = f"""
WITH RECURSIVE members AS (
    SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS (
    FROM members
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN vector]) AND list_bool_or([x != 0 FOR x IN vector])
), links AS (
    SELECT a.id AS a, b.id AS b FROM usable a JOIN usable b ON a.id != b.id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.95
), {_COMPONENTS}
SELECT id AS vec_id, n_links, least_id AS component_id, id = least_id AS kept FROM described
"""
