"""Naive DuckDB SQL reference implementations of the corpus jobs, used to verify them in tests."""

from string import ascii_lowercase, ascii_uppercase

from starforge.llm.jobs import BLOCKED_FOLDERS, BLOCKED_HOST_WORDS, SITE_RULES

_CASE_FOLD_ARGS = f"'{ascii_uppercase}', '{ascii_lowercase}'"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

URL_VERDICTS_SQL = f"""
WITH places AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_CASE_FOLD_ARGS}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
fitting AS (
    SELECT host, path, pattern, verdict, priority
    FROM places
    JOIN (VALUES {", ".join(map(str, SITE_RULES))}) AS sites (pattern, verdict, priority)
        ON ends_with('.' || host, '.' || split_part(pattern, '/', 1))
        AND starts_with(path, pattern[instr(pattern, '/'):])
    UNION ALL
    SELECT host, path, '*^' || word || '^*', 'block', 0
    FROM places JOIN unnest({list(BLOCKED_HOST_WORDS)}) AS words (word)
        ON list_contains(regexp_extract_all(host, '[a-z0-9]+'), word)
    UNION ALL
    SELECT host, path, '*/' || folder || '/', 'block', 0
    FROM places JOIN unnest({list(BLOCKED_FOLDERS)}) AS folders (folder)
        ON starts_with(path, '/' || folder || '/')
),
winners AS (
    FROM fitting QUALIFY row_number() OVER (
        PARTITION BY host, path ORDER BY priority DESC, length(pattern) DESC, verdict, pattern DESC
    ) = 1
)
SELECT page_id, host, path, if(priority > 0, pattern, NULL) AS rule,
    coalesce(verdict, 'allow') AS verdict, pattern
FROM places LEFT JOIN winners USING (host, path)
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 4], ' ') AS shingle
    FROM (SELECT doc_id, regexp_extract_all(translate(text, {_CASE_FOLD_ARGS}), {_WORD_PATTERN}) AS words
        FROM documents), unnest(range(1, greatest(len(words) - 3, 2))) AS places (place)
    WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
links AS (
    SELECT ours, theirs
    FROM (
        SELECT a.doc_id AS ours, b.doc_id AS theirs, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = ours JOIN sizes b ON b.doc_id = theirs
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
),
reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, theirs FROM reached JOIN links ON other = ours
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

DEDUPLICATED_LINES_SQL = f"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
copies AS (
    SELECT *,
        length(line) >= 20 AND row_number() OVER (PARTITION BY line ORDER BY doc_id, place) > 1
            AS repeats_line,
        follower NOTNULL
            AND row_number() OVER (PARTITION BY line, follower ORDER BY doc_id, place) > 1
            AS repeats_pair
    FROM (
        SELECT *, lead(line) OVER (PARTITION BY doc_id ORDER BY place) AS follower
        FROM lines WHERE regexp_matches(line, {_WORD_PATTERN})
    )
),
removed AS (
    SELECT doc_id, place, true AS is_gone FROM copies
    QUALIFY repeats_line OR repeats_pair
        OR lag(repeats_pair) OVER (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id,
    coalesce(
        string_agg(line, chr(10) ORDER BY place) FILTER (is_gone ISNULL), if(max(is_gone), '', NULL)
    ) AS text,
    count(is_gone) AS n_removed
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
"""
