"""DuckDB reference queries for the data quality checks. Tests compare job output against them."""

from starforge.functions.sql import normalize_text_sql, instant_sql
from starforge.plans.sql import ENTITY_CTES
from starforge.quality.keys import FOREIGN_KEYS, LOOKUP_KEYS
from starforge.schemas import BIGINT, STAGED_TABLES, STRING

_TABLES_IN_DEPENDENCY_ORDER = dict.fromkeys(
    [
        "themes",
        "part_categories",
        "colors",
        "minifigs",
        "brick_sets",
        "brick_parts",
        *STAGED_TABLES,
    ]
)

QUARANTINE_PART_LINES_SQL = """
SELECT *, nullif(concat_ws(',',
    if(EXISTS (FROM inventories i WHERE i.id = l.inventory_id), NULL, 'inventory'),
    if(EXISTS (FROM brick_parts p WHERE p.part_num = l.part_num), NULL, 'part'),
    if(EXISTS (FROM colors c WHERE c.id = l.color_id), NULL, 'color'),
    if(quantity >= 1, NULL, 'quantity'),
    if(is_spare IS NULL, 'spare', NULL)
), '') AS reasons
FROM inventory_parts l
"""

CHECK_FIGURE_TIMESTAMPS_SQL = f"""
SELECT set_num, last_modified_dt, {instant_sql("last_modified_dt")} AS last_modified,
    CASE WHEN last_modified IS NOT NULL THEN 'ok' WHEN last_modified_dt IS NULL THEN 'missing'
        ELSE 'bad' END AS verdict
FROM minifigs
"""

FACT_INFLATION_SQL = """
WITH copied AS (
    SELECT l.line, l.inventory_id, l.quantity, count(*) AS copies
    FROM (SELECT *, row_number() OVER () AS line FROM inventory_parts) l
    LEFT JOIN brick_parts p ON l.part_num IS NOT DISTINCT FROM p.part_num
    LEFT JOIN part_categories k ON p.part_cat_id IS NOT DISTINCT FROM k.id
    LEFT JOIN colors c ON l.color_id IS NOT DISTINCT FROM c.id
    GROUP BY ALL
)
SELECT inventory_id, count(*) AS source_rows, sum(copies)::BIGINT AS fact_rows,
    max(copies) AS max_copies, sum(coalesce(quantity, 0) * (copies - 1))::BIGINT AS extra_quantity
FROM copied GROUP BY inventory_id HAVING max(copies) > 1
"""


def _orphan_counts_sql(link: str) -> str:
    table, column = link.split(".")
    parent_keys_sql = " UNION ".join(
        f"SELECT {LOOKUP_KEYS[t]} AS known FROM {t}" for t in FOREIGN_KEYS[link]
    )
    return f"""
    SELECT '{link}' AS link, count(*) AS row_count, count(*) - count({column}) AS null_rows,
        count({column}) FILTER (known IS NULL) AS orphan_rows,
        count(DISTINCT {column}) FILTER (known IS NULL) AS orphan_values
    FROM {table} LEFT JOIN (SELECT DISTINCT known FROM ({parent_keys_sql})) ON {column} = known"""


ORPHAN_REFERENCES_SQL = " UNION ALL ".join(map(_orphan_counts_sql, FOREIGN_KEYS))


def _duplicate_keys_sql(table: str, key: str) -> str:
    columns = ", ".join(
        name for name in STAGED_TABLES[table].names if name != "row_pos"
    )
    return f"""
    SELECT '{table}' AS table_name, {key}::VARCHAR AS key_value, count(*) AS row_count,
        count(DISTINCT ({columns})) AS variants
    FROM {table} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1"""


DUPLICATE_LOOKUP_KEYS_SQL = " UNION ALL ".join(
    map(_duplicate_keys_sql, LOOKUP_KEYS, LOOKUP_KEYS.values())
)

PROFILE_COLUMNS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
        count(*) - count({field.name}) AS null_count,
        count(DISTINCT {field.name}) AS distinct_count,
        min({field.name if field.dataType == BIGINT else "NULL"})::BIGINT AS min_value,
        max({field.name if field.dataType == BIGINT else "NULL"})::BIGINT AS max_value,
        max(length({field.name if field.dataType == STRING else "NULL"}))::BIGINT AS max_length
    FROM {table}""" for table, schema in STAGED_TABLES.items() for field in schema)

REPAIR_PART_KEYS_SQL = f"""
WITH orphans AS (
    SELECT part_num, count(*) AS line_count
    FROM inventory_parts ANTI JOIN brick_parts USING (part_num)
    WHERE part_num IS NOT NULL GROUP BY part_num
)
SELECT o.part_num, o.line_count, count(DISTINCT p.part_num) AS candidates,
    if(candidates = 1, min(p.part_num), NULL) AS repaired
FROM orphans o
LEFT JOIN brick_parts p
    ON ltrim({normalize_text_sql("o.part_num")}, '0') = ltrim({normalize_text_sql("p.part_num")}, '0')
GROUP BY o.part_num, o.line_count
"""

RECONCILE_SET_SIZES_SQL = f"""
WITH {ENTITY_CTES}
SELECT s.set_num, c.inventory_id, s.declared,
    if(c.inventory_id IS NULL, NULL, coalesce(sum(l.quantity), 0))::BIGINT AS counted,
    counted - s.declared AS difference,
    CASE
        WHEN c.inventory_id IS NULL THEN 'no_inventory' WHEN s.declared IS NULL THEN 'undeclared'
        WHEN difference = 0 THEN 'match' WHEN difference < 0 THEN 'short' ELSE 'over'
    END AS verdict
FROM distinct_sets s
LEFT JOIN current_inventory c USING (set_num)
LEFT JOIN inventory_parts l
    ON l.inventory_id = c.inventory_id AND l.quantity > 0 AND l.is_spare IS NOT TRUE
GROUP BY s.set_num, c.inventory_id, s.declared
"""

RECOUNT_COLOR_STATS_SQL = f"""
WITH {ENTITY_CTES},
used AS (
    SELECT * FROM distinct_sets JOIN current_inventory USING (set_num)
    JOIN inventory_parts USING (inventory_id) WHERE quantity > 0
)
SELECT c.id AS color_id, coalesce(sum(quantity), 0)::BIGINT AS num_parts,
    count(DISTINCT set_num) AS num_sets, min(year) AS y1, max(year) AS y2,
    coalesce(sum(quantity), 0)::BIGINT - c.num_parts AS parts_gap,
    count(DISTINCT set_num) - c.num_sets AS sets_gap
FROM distinct_colors c LEFT JOIN used ON used.color_id = c.id
GROUP BY c.id, c.num_parts, c.num_sets
"""


def _classified_rows_cte(table: str) -> str:
    key = LOOKUP_KEYS.get(table)
    orphan_conditions = ["false"]
    for fk, parents in FOREIGN_KEYS.items():
        if fk.startswith(f"{table}."):
            key_queries = [
                f"SELECT {LOOKUP_KEYS[parent]} FROM judged_{parent} WHERE outcome = 'kept'"
                for parent in parents
            ]
            orphan_conditions.append(
                f"({fk} NOTNULL AND {fk} NOT IN ({' UNION '.join(key_queries)}))"
            )
    sort_cols = ", ".join(STAGED_TABLES[table].names)
    is_duplicate = (
        f"row_number() OVER (PARTITION BY {key}, dangles ORDER BY {sort_cols}) > 1"
    )
    return f"""judged_{table} AS (
        SELECT *, CASE WHEN {key or 1} ISNULL THEN 'null_key' WHEN dangles THEN 'orphan'
            WHEN {is_duplicate if key else "false"} THEN 'duplicate_key' ELSE 'kept' END AS outcome
        FROM (SELECT *, {" OR ".join(orphan_conditions)} AS dangles FROM {table})
    )"""


def _outcome_counts_sql(table: str) -> str:
    key_count = (
        f"count(DISTINCT {LOOKUP_KEYS[table]})" if table in LOOKUP_KEYS else "NULL"
    )
    quantity = (
        "coalesce(sum(quantity), 0)"
        if "quantity" in STAGED_TABLES[table].names
        else "NULL"
    )
    return f"""SELECT '{table}' AS table_name, outcome, count(*) AS row_count,
        {key_count}::BIGINT AS key_count, {quantity}::BIGINT AS quantity_sum
    FROM judged_{table} GROUP BY outcome"""


CLEAN_CATALOG_SQL = f"""
WITH {", ".join(map(_classified_rows_cte, _TABLES_IN_DEPENDENCY_ORDER))}
{" UNION ALL ".join(map(_outcome_counts_sql, STAGED_TABLES))}
"""
