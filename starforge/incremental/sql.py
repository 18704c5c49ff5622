"""DuckDB reference queries that the tests use to verify the incremental jobs."""

from starforge.endpoint.sql import RECORDS_CTES
from starforge.functions.sql import instant_sql
from starforge.plans.sql import ENTITY_CTES

_ATTRIBUTE_COLUMNS = "name, num_parts, set_img_url, set_url"
_RECENCY_COLUMNS = f"last_modified, {_ATTRIBUTE_COLUMNS}"


def _order_desc_sql(columns: str) -> str:
    return ", ".join(f"{name} DESC NULLS LAST" for name in columns.split(", "))


def _timestamped_records_sql(table: str) -> str:
    return f"""SELECT set_num, {_ATTRIBUTE_COLUMNS}, {instant_sql("last_modified_dt")} AS last_modified
    FROM {table} WHERE set_num IS NOT NULL"""


def latest_records_sql(table: str, order_by: str = _RECENCY_COLUMNS) -> str:
    """Build a query that selects the latest row for each figure in ``table``."""
    return f"""SELECT * FROM ({_timestamped_records_sql(table)})
    QUALIFY row_number() OVER (PARTITION BY set_num ORDER BY {_order_desc_sql(order_by)}) = 1"""


def _upsert_sql(order_by: str, insert_action: str) -> str:
    """Build a query for each figure's latest staged or API record, preferring staged on ties."""
    return f"""
    SELECT * EXCLUDE (served),
        CASE WHEN NOT served THEN 'kept'
            WHEN bool_and(served) OVER (PARTITION BY set_num) THEN '{insert_action}' ELSE 'updated'
        END AS action
    FROM (
        SELECT *, false AS served FROM ({_timestamped_records_sql("minifigs")})
        UNION ALL
        SELECT *, true FROM ({_timestamped_records_sql("records")})
    )
    QUALIFY row_number() OVER (PARTITION BY set_num ORDER BY {_order_desc_sql(order_by)}, served) = 1"""


UPSERT_FIGURES_SQL = f"WITH {RECORDS_CTES} {_upsert_sql(_RECENCY_COLUMNS, 'inserted')}"

REFRESH_FIGURE_FACTS_SQL = f"""
WITH {RECORDS_CTES}
SELECT l.*, set_url, last_modified, coalesce(action, 'kept') AS action
FROM inventory_minifigs l
LEFT JOIN ({_upsert_sql("last_modified, set_url", "filled")}) ON set_num = fig_num
"""

FIGURE_CHANGES_SQL = f"""
WITH {RECORDS_CTES}
SELECT set_num,
    CASE WHEN o.set_num IS NULL THEN 'added' WHEN n.set_num IS NULL THEN 'removed' ELSE 'edited'
    END AS change,
    if(change = 'edited', concat_ws(',',
        if(o.name IS DISTINCT FROM n.name, 'name', NULL),
        if(o.num_parts IS DISTINCT FROM n.num_parts, 'num_parts', NULL),
        if(o.set_img_url IS DISTINCT FROM n.set_img_url, 'set_img_url', NULL),
        if(o.set_url IS DISTINCT FROM n.set_url, 'set_url', NULL)
    ), NULL) AS changed_fields,
    o.last_modified AS old_modified, n.last_modified AS new_modified
FROM ({latest_records_sql("minifigs")}) o FULL JOIN ({latest_records_sql("records")}) n USING (set_num)
WHERE changed_fields IS DISTINCT FROM ''
"""

FIGURE_HISTORY_SQL = f"""
WITH {RECORDS_CTES},
states AS (
    SELECT * FROM ({_timestamped_records_sql("minifigs")} UNION ALL {_timestamped_records_sql("records")})
    WHERE last_modified IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY set_num, last_modified ORDER BY {_order_desc_sql(_ATTRIBUTE_COLUMNS)}
    ) = 1
),
starts AS (
    SELECT * FROM states
    QUALIFY ({_ATTRIBUTE_COLUMNS}) IS DISTINCT FROM
        lag(({_ATTRIBUTE_COLUMNS})) OVER (PARTITION BY set_num ORDER BY last_modified)
)
SELECT set_num, (row_number() OVER in_time)::INT AS version, {_ATTRIBUTE_COLUMNS},
    last_modified AS valid_from, lead(last_modified) OVER in_time AS valid_to
FROM starts
WINDOW in_time AS (PARTITION BY set_num ORDER BY last_modified)
"""

INVENTORY_REVISION_DIFF_SQL = """
WITH revisions AS (
    SELECT set_num, id AS new_id,
        lag(id) OVER (PARTITION BY set_num ORDER BY max(version) NULLS FIRST, id) AS old_id
    FROM inventories WHERE set_num IS NOT NULL AND id IS NOT NULL GROUP BY set_num, id
    QUALIFY old_id IS NOT NULL
),
contents AS (
    SELECT inventory_id, part_num, color_id, sum(quantity)::BIGINT AS total FROM inventory_parts
    WHERE quantity > 0 AND part_num IS NOT NULL AND color_id IS NOT NULL GROUP BY ALL
)
SELECT set_num, old_id, new_id, part_num, color_id,
    coalesce(o.total, 0) AS old_quantity, coalesce(n.total, 0) AS new_quantity,
    CASE WHEN o.total IS NULL THEN 'added' WHEN n.total IS NULL THEN 'removed' ELSE 'recounted'
    END AS change
FROM (SELECT * FROM revisions JOIN contents ON inventory_id = old_id) o
FULL JOIN (SELECT * FROM revisions JOIN contents ON inventory_id = new_id) n
    USING (set_num, old_id, new_id, part_num, color_id)
WHERE o.total IS DISTINCT FROM n.total
"""

SURROGATE_KEY_FACTS_SQL = """
WITH part_keys AS (
    SELECT part_num, min(late) AS inferred,
        row_number() OVER (ORDER BY min(late), part_num) AS part_key
    FROM (
        SELECT part_num, false AS late FROM brick_parts
        UNION ALL
        SELECT part_num, true FROM inventory_parts
    )
    WHERE part_num IS NOT NULL GROUP BY part_num
)
SELECT inventory_id, coalesce(part_key, 0) AS part_key, color_id, quantity,
    coalesce(inferred, false) AS inferred
FROM inventory_parts LEFT JOIN part_keys USING (part_num)
"""

RELOAD_YEAR_PARTITION_SQL = f"""
WITH {ENTITY_CTES},
dated AS (
    SELECT *, coalesce(year = max(year) OVER (), false) AS reloaded
    FROM inventory_parts
    LEFT JOIN (
        SELECT inventory_id, min(year) AS year FROM set_inventories GROUP BY inventory_id
    ) USING (inventory_id)
)
SELECT year, count(*) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS quantity_sum, reloaded
FROM (
    SELECT * FROM dated WHERE NOT reloaded
    UNION ALL
    SELECT DISTINCT * FROM dated WHERE reloaded AND quantity > 0
)
GROUP BY year, reloaded
"""
