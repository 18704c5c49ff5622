"""DuckDB reference queries that tests compare the endpoint jobs against."""

from starforge.functions.sql import utc_sql

RECORD_FIELDS = "set_num, name, num_parts, set_img_url, set_url, last_modified_dt"


def _json_integer_sql(document: str, field: str) -> str:
    return f"""CASE WHEN json_type({document}, '$.{field}') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(({document} ->> '$.{field}') AS BIGINT) END"""


# CTEs for the parsed responses, the objects in their results arrays, and each object's fields.
RECORDS_CTES = f"""
parsed AS (
    SELECT *, nullif(document ->> '$.next', '') AS next
    FROM (
        SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN
            CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS document
        FROM api_responses
    )
),
items AS (
    SELECT * FROM (
        SELECT response_id, fetched_at, unnest(results) AS item,
            generate_subscripts(results, 1)::INT AS position
        FROM (SELECT *, json_extract(document, '$.results[*]') AS results FROM parsed)
    ) WHERE json_type(item) = 'OBJECT'
),
records AS (
    SELECT response_id, position, item ->> '$.set_num' AS set_num, item ->> '$.name' AS name,
        {_json_integer_sql("item", "num_parts")} AS num_parts, item ->> '$.set_img_url' AS set_img_url,
        item ->> '$.set_url' AS set_url, item ->> '$.last_modified_dt' AS last_modified_dt
    FROM items
)"""


def _pagination_ctes(predicate: str) -> str:
    """Build CTEs that paginate listings using each URL's first response matching ``predicate``."""
    return f"""
answers AS (
    SELECT * FROM parsed WHERE {predicate}
    QUALIFY row_number() OVER (PARTITION BY listing_id, url ORDER BY response_id) = 1
),
walk AS (
    SELECT listing_id, arg_min(url, response_id) AS url, [arg_min(url, response_id)] AS seen
    FROM api_responses GROUP BY listing_id
    UNION ALL
    SELECT listing_id, next, list_append(seen, next)
    FROM walk JOIN answers USING (listing_id, url)
    WHERE NOT list_contains(seen, next)
),
requests AS (
    SELECT *, len(seen)::INT AS page FROM walk LEFT JOIN answers USING (listing_id, url)
)"""


PAGE_RECORDS_SQL = f"WITH {RECORDS_CTES} SELECT * FROM records"

STAGE_API_FIGURES_SQL = f"""
WITH RECURSIVE {RECORDS_CTES}, {_pagination_ctes("status <> 429")}
SELECT listing_id, page, position, {RECORD_FIELDS},
    listing_id IN (
        SELECT listing_id FROM requests WHERE document IS NOT NULL AND next IS NULL
    ) AS complete
FROM requests JOIN records USING (response_id)
"""

RESUME_API_EXTRACT_SQL = f"""
WITH RECURSIVE {RECORDS_CTES}, {_pagination_ctes("document IS NOT NULL")},
runs AS (
    SELECT r.listing_id, r.page, r.response_id,
        1 + sum(count(f.response_id)) OVER (PARTITION BY r.listing_id ORDER BY r.page) AS run
    FROM requests r
    LEFT JOIN api_responses f ON f.listing_id = r.listing_id AND f.url = r.url
        AND f.status <> 429 AND f.response_id < r.response_id
    GROUP BY r.listing_id, r.page, r.response_id
)
SELECT listing_id, page, position, run::INT AS run, {RECORD_FIELDS}
FROM runs JOIN records USING (response_id)
WHERE run <= 4
"""

AUDIT_API_LISTINGS_SQL = f"""
WITH RECURSIVE {RECORDS_CTES}, {_pagination_ctes("status <> 429")}
SELECT listing_id,
    arg_max(CASE
        WHEN response_id IS NULL THEN 'no_response'
        WHEN status <> 200 THEN 'http_error'
        WHEN document IS NULL THEN 'bad_body'
        WHEN next IS NULL THEN 'complete'
        ELSE 'loop'
    END, page) AS outcome,
    arg_max(url, page) AS last_url,
    count(DISTINCT page) FILTER (document IS NOT NULL) AS pages_read,
    count(position) AS records,
    max({_json_integer_sql("document", "count")}) FILTER (page = 1) AS declared,
    declared - count(DISTINCT set_num) AS missing
FROM requests LEFT JOIN records USING (response_id)
GROUP BY listing_id
"""

AUDIT_API_PACING_SQL = r"""
WITH timed AS (
    SELECT listing_id, status,
        CASE
            WHEN status = 200 THEN epoch_us(fetched_at) + 1000000
            WHEN status = 429 AND regexp_full_match(retry_after, '\d{1,9}(\.\d{1,6})?')
                THEN epoch_us(fetched_at) + (retry_after::DECIMAL(24, 6) * 1000000)::BIGINT
            WHEN status = 429 THEN coalesce(
                epoch_us(try_strptime(retry_after, '%a, %d %b %Y %H:%M:%S GMT')),
                epoch_us(fetched_at) + 1000000
            )
        END - epoch_us(lead(fetched_at) OVER (PARTITION BY listing_id ORDER BY response_id))
            AS early_by
    FROM api_responses
)
SELECT listing_id, count(*) AS requests, count(*) FILTER (status = 429) AS throttled,
    count(*) FILTER (status = 429 AND early_by > 0) AS early_retries,
    count(*) FILTER (status = 200 AND early_by > 0) AS hasty_pages,
    greatest(max(early_by), 0) / 1000000 AS worst_seconds
FROM timed GROUP BY listing_id
"""

API_FIELD_DRIFT_SQL = f"""
WITH {RECORDS_CTES}
SELECT entry.key AS field,
    CASE entry.type
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' ELSE 'number'
    END AS json_type,
    count(*) AS records,
    count(*) / (SELECT count(*) FROM items) AS share,
    {utc_sql("min(fetched_at)")} AS first_seen,
    {utc_sql("max(fetched_at)")} AS last_seen,
    list_contains(string_split('{RECORD_FIELDS}', ', '), entry.key) AS known
FROM items, json_each(item) AS entry
GROUP BY 1, 2
"""
