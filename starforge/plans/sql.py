"""DuckDB reference queries for the star schema and its views, used by tests to verify the jobs."""

from collections.abc import Mapping

from pyspark.sql.types import StructType

from starforge.endpoint.sql import STAGE_API_FIGURES_SQL
from starforge.functions.sql import instant_sql
from starforge.plans.warehouse import WAREHOUSE_TABLES
from starforge.schemas import SQL_TABLES, STAGED_TABLES, STAR_SCHEMA, STRING
from starforge.sources.csv_files import NULL_WORDS

# CTEs for the shared entities: sets, colors, current inventories and all set inventories.
ENTITY_CTES = """
distinct_sets AS (
    SELECT set_num, min(year) FILTER (year > 0) AS year, min(theme_id) AS theme_id,
        max(num_parts) AS declared
    FROM brick_sets WHERE set_num IS NOT NULL GROUP BY set_num
),
distinct_colors AS (
    SELECT * FROM colors WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_pos) = 1
),
current_inventory AS (
    SELECT set_num, version, id AS inventory_id
    FROM inventories WHERE id IS NOT NULL AND set_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY set_num ORDER BY version DESC NULLS LAST, id DESC) = 1
),
set_inventories AS (
    SELECT DISTINCT s.*, i.id AS inventory_id
    FROM distinct_sets s JOIN inventories i USING (set_num)
)"""

RELATIONSHIP_COUNTS_SQL = """
SELECT parent_part_num, rel_type, rel_type_desc, count(*) AS counting
FROM part_relationships
JOIN (
    VALUES ('A', 'Alternative'), ('B', 'Sub-Part'), ('M', 'Mold'), ('P', 'Print'), ('R', 'Pair'),
        ('T', 'Pattern')
) AS kinds (rel_type, rel_type_desc) USING (rel_type)
WHERE parent_part_num IS NOT NULL
GROUP BY ALL
"""

RELATIONSHIP_SUMMARY_SQL = f"""
SELECT parent_part_num,
    string_agg(c.rel_type, ', ' ORDER BY c.rel_type) AS rel_type,
    string_agg(c.rel_type_desc, ', ' ORDER BY c.rel_type) AS rel_type_desc
FROM ({RELATIONSHIP_COUNTS_SQL}) c
GROUP BY parent_part_num
"""

_SET_AND_THEME = """s.name AS set_name, s.year, s.theme_id, s.num_parts AS numparts,
    s.img_url AS set_img_url, t.id AS themesid, t.name AS themes_name, t.parent_id"""

INVENTORY_SUMMARY_SQL = f"""
SELECT i.id AS inventory_id, i.version, i.set_num AS setnum, {_SET_AND_THEME}
FROM inventories i
LEFT JOIN brick_sets s ON i.set_num IS NOT DISTINCT FROM s.set_num
LEFT JOIN themes t ON s.theme_id IS NOT DISTINCT FROM t.id
"""

SETS_MASTER_SQL = f"""
SELECT l.inventory_id, l.set_num AS setnum, l.quantity, {_SET_AND_THEME}
FROM inventory_sets l
LEFT JOIN brick_sets s ON l.set_num IS NOT DISTINCT FROM s.set_num
LEFT JOIN themes t ON s.theme_id IS NOT DISTINCT FROM t.id
"""

PARTS_MASTER_SQL = f"""
SELECT l.inventory_id, l.part_num AS part_num_id, l.color_id, l.quantity, l.is_spare, l.img_url,
    p.name AS part_name, p.part_cat_id, p.part_material,
    k.id AS part_categories_id, k.name AS part_category_name,
    c.name, c.rgb, c.is_trans, r.rel_type, r.rel_type_desc
FROM inventory_parts l
LEFT JOIN brick_parts p ON l.part_num IS NOT DISTINCT FROM p.part_num
LEFT JOIN part_categories k ON p.part_cat_id IS NOT DISTINCT FROM k.id
LEFT JOIN colors c ON l.color_id IS NOT DISTINCT FROM c.id
LEFT JOIN ({RELATIONSHIP_SUMMARY_SQL}) r ON l.part_num = r.parent_part_num
"""

MINIFIGS_MASTER_SQL = f"""
SELECT l.inventory_id, l.fig_num, l.quantity, f.set_num, f.name, f.num_parts, f.set_url,
    {instant_sql("f.last_modified_dt")} AS last_modified_dt,
    i.version, i.setnum, i.set_name, i.year, i.theme_id, i.numparts, i.themes_name
FROM inventory_minifigs l
LEFT JOIN minifigs f ON l.fig_num IS NOT DISTINCT FROM f.set_num
LEFT JOIN ({INVENTORY_SUMMARY_SQL}) i ON l.inventory_id IS NOT DISTINCT FROM i.inventory_id
"""

DIMENSION_SETS_SQL = """
SELECT set_num AS setNum, name AS setName, year, theme_id AS themeId, num_parts AS numParts,
    img_url AS imageUrl
FROM brick_sets
"""

DIMENSION_COLORS_SQL = """
SELECT id AS colorId, name AS colorName, rgb, is_trans AS isTransparent, num_parts AS numParts,
    num_sets AS numSets, y1 AS year1, y2 AS year2
FROM colors
WHERE row_pos IN (SELECT min(row_pos) FROM colors GROUP BY id)
"""

DIMENSION_PARTS_SQL = f"""
SELECT DISTINCT part_name AS partName, part_num_id AS partNumber, part_cat_id AS partCategoryId,
    part_category_name AS partCategoryName, part_material AS partMaterial,
    rel_type AS relationshipType, rel_type_desc AS relationshipTypeDesc
FROM ({PARTS_MASTER_SQL})
"""

FT_INV_MINIFIGS_SQL = f"""
SELECT inventory_id, fig_num, quantity, set_num, set_url, last_modified_dt AS last_modified
FROM ({MINIFIGS_MASTER_SQL})
"""

FT_INV_SETS_SQL = f"""
SELECT inventory_id, setnum, numparts AS num_parts, set_img_url, quantity FROM ({SETS_MASTER_SQL})
"""

FT_INV_PARTS_SQL = f"""
SELECT inventory_id, part_num_id, color_id, quantity, is_spare, img_url FROM ({PARTS_MASTER_SQL})
"""

STAR_SQL = {
    "dimension_sets": DIMENSION_SETS_SQL,
    "dimension_colors": DIMENSION_COLORS_SQL,
    "dimension_parts": DIMENSION_PARTS_SQL,
    "ft_inv_minifigs": FT_INV_MINIFIGS_SQL,
    "ft_inv_sets": FT_INV_SETS_SQL,
    "ft_inv_parts": FT_INV_PARTS_SQL,
}

RELATED_PART_LISTS_SQL = """
SELECT parent_part_num, count(*) AS links,
    string_agg(child_part_num, ', ' ORDER BY rel_type, child_part_num) AS children,
    string_agg(rel_type, ', ' ORDER BY rel_type, child_part_num) AS rel_types
FROM (SELECT DISTINCT * FROM part_relationships WHERE COLUMNS(*) IS NOT NULL)
GROUP BY parent_part_num
"""

CURRENT_INVENTORIES_SQL = f"""
WITH {ENTITY_CTES}
SELECT set_num, c.inventory_id, c.version, count(DISTINCT i.id) - 1 AS superseded
FROM current_inventory c JOIN inventories i USING (set_num)
GROUP BY ALL
"""

LOOKUP_INVENTORY_OWNERS_SQL = """
SELECT i.*, s.name AS name_x, s.year, s.theme_id, s.num_parts AS num_parts_x, s.img_url,
    f.name AS name_y, f.num_parts AS num_parts_y, f.set_img_url, f.set_url, f.last_modified_dt
FROM inventories i
LEFT JOIN brick_sets s ON i.set_num IS NOT DISTINCT FROM s.set_num
LEFT JOIN minifigs f ON i.set_num IS NOT DISTINCT FROM f.set_num
"""

ELEMENT_CATALOG_SQL = """
SELECT part_num, color_id, count(*) AS line_count, sum(greatest(quantity, 0))::BIGINT AS pieces,
    first(l.img_url ORDER BY votes DESC, l.img_url) FILTER (l.img_url <> '') AS img_url,
    count(DISTINCT l.img_url) FILTER (l.img_url <> '') AS pictures
FROM (
    SELECT *, count(*) OVER (PARTITION BY part_num, color_id, img_url) AS votes FROM inventory_parts
) l
WHERE part_num IS NOT NULL AND color_id IS NOT NULL
GROUP BY part_num, color_id
"""

DISTINCT_PART_LINES_SQL = (
    "SELECT *, count(*) AS copies FROM inventory_parts GROUP BY ALL"
)

PREVIEW_PART_LINES_SQL = """
SELECT row_number() OVER (
        ORDER BY inventory_id, part_num, color_id, quantity, is_spare, img_url
    )::INT AS position, *
FROM inventory_parts
QUALIFY position <= 5
"""


def csv_round_trip_sql(query: str, schema: StructType) -> str:
    """Wrap ``query`` to simulate a CSV round trip: empty strings and null markers become null."""
    null_literals = ", ".join(f"'{marker}'" for marker in ("", *NULL_WORDS))
    columns = [
        (
            f"if({name} IN ({null_literals}), NULL, {name}) AS {name}"
            if name in _string_columns(schema)
            else name
        )
        for name in schema.names
    ]
    return f"SELECT {', '.join(columns)} FROM ({query})"


def star_totals_sql(
    minifigs_query: str, label_col: str, output_names: Mapping[str, str]
) -> str:
    """Build SQL for the star schema's control totals from staged tables and ``minifigs_query``.

    Column ``label_col`` identifies each output by its entry in ``output_names``.
    """
    source_queries = {table: f"SELECT * FROM main.{table}" for table in SQL_TABLES} | {
        "minifigs": minifigs_query
    }
    staging_ctes = [
        f"{table} AS ({csv_round_trip_sql(query, STAGED_TABLES[table])})"
        for table, query in source_queries.items()
    ]
    totals_queries = [
        f"""SELECT '{output_names[output]}' AS {label_col}, *
        FROM ({table_totals_sql(STAR_SQL[output], schema)})"""
        for output, schema in STAR_SCHEMA.items()
    ]
    return f"WITH {', '.join(staging_ctes)} {' UNION ALL '.join(totals_queries)}"


def table_totals_sql(query: str, schema: StructType) -> str:
    """Build SQL for a query's row count, null count, total string length and total quantity."""
    null_count_expr = " + ".join(
        f"count(*) FILTER ({name} IS NULL)" for name in schema.names
    )
    length_expr = " + ".join(
        f"coalesce(sum(length({name})), 0)" for name in _string_columns(schema)
    )
    quantity_expr = (
        "coalesce(sum(quantity), 0)" if "quantity" in schema.names else "NULL"
    )
    return f"""SELECT count(*) AS row_count, {null_count_expr} AS null_cells,
        ({length_expr})::BIGINT AS text_length, {quantity_expr}::BIGINT AS quantity_sum
    FROM ({query})"""


def _string_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if field.dataType == STRING]


DAILY_REFRESH_SQL = star_totals_sql(
    STAGE_API_FIGURES_SQL, "table_name", WAREHOUSE_TABLES
)
