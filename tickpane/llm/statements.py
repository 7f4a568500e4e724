"""Reference SQL for validating the results of ``queries`` against a second engine.

The statements cover the parts expressible in SQL. They use the DuckDB dialect and read from a
view named ``documents``.
"""

_ASCII_LOWER = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_WORDS = _WORDS.replace("text", _ASCII_LOWER)

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_LOWER_WORDS} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 1) + 1), lambda i: array_to_string(words[i:i + 3], ' ')
    )) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS overlap
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY ALL
),
links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * overlap >= 85 * (a.size + b.size - overlap)
),
reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id,
       coalesce(any_value(size), 0) AS n_shingles,
       min(target) AS component_id,
       (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""

REPEATED_PASSAGE_REMOVAL = f"""
WITH split AS (SELECT doc_id, {_WORDS} AS words FROM documents),
windows AS (
    SELECT doc_id,
           unnest(range(1, len(words) - 48)) AS start,
           unnest(list_transform(
               range(1, len(words) - 48), lambda i: md5(array_to_string(words[i:i + 49], ' '))
           )) AS passage
    FROM split
),
repeated AS (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place FROM repeated),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM placed ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

UNEDITED_LICENSE_NOTICES = rf"""
WITH split AS (
    SELECT doc_id,
           regexp_extract_all(coalesce({_ASCII_LOWER}, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')
               AS words
    FROM documents
),
notices(phrase, name) AS (
    VALUES (['under', 'the', 'mit', 'license'], 'mit'),
           (['apache', 'license', 'version', '2'], 'apache-2'),
           (['cc', 'by', 'nc'], 'cc-by-nc')
),
places AS (
    SELECT doc_id, name, unnest(list_filter(
        range(len(words)), lambda i: words[i + 1:i + len(phrase)] = phrase
    )) AS place
    FROM split, notices
)
SELECT doc_id,
       any_value(len(words)) AS n_words,
       count(place) AS n_base,
       min(place) AS first_word,
       max(place) AS last_word,
       coalesce(string_agg(DISTINCT name, ',' ORDER BY name), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id)
GROUP BY doc_id
"""
