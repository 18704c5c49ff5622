"""The reports stated in DuckDB SQL. Tests compare the jobs with it."""

from starforge.functions.sql import normalize_text_sql
from starforge.plans.sql import ENTITY_CTES

SET_CONTENTS_SQL = f"""
WITH {ENTITY_CTES}
SELECT s.set_num, c.inventory_id,
    coalesce(sum(quantity) FILTER (is_spare IS NOT TRUE), 0)::BIGINT AS pieces,
    coalesce(sum(quantity) FILTER (is_spare), 0)::BIGINT AS spares,
    count(DISTINCT part_num) AS part_kinds,
    count(DISTINCT color_id) AS color_kinds,
    (SELECT coalesce(sum(f.quantity), 0) FROM inventory_minifigs f
        WHERE f.inventory_id = c.inventory_id AND f.quantity > 0)::BIGINT AS figures,
    (SELECT coalesce(sum(n.quantity), 0) FROM inventory_sets n
        WHERE n.inventory_id = c.inventory_id AND n.quantity > 0)::BIGINT AS contained_sets
FROM distinct_sets s
LEFT JOIN current_inventory c USING (set_num)
LEFT JOIN inventory_parts l ON l.inventory_id = c.inventory_id AND l.quantity > 0
GROUP BY s.set_num, c.inventory_id
"""

THEME_YEAR_TOTALS_SQL = f"""
WITH {ENTITY_CTES}
SELECT CASE grouping(theme_id, year)
        WHEN 0 THEN 'theme_year' WHEN 1 THEN 'theme' WHEN 2 THEN 'year' ELSE 'all'
    END AS level,
    theme_id, year, count(*) AS set_count, sum(c.pieces)::BIGINT AS pieces,
    avg(c.pieces) AS mean_pieces, max(c.pieces) AS max_pieces
FROM distinct_sets JOIN ({SET_CONTENTS_SQL}) c USING (set_num)
GROUP BY CUBE (theme_id, year)
HAVING count(*) > 0
"""

EXCLUSIVE_ELEMENTS_SQL = f"""
WITH {ENTITY_CTES},
uses AS (
    SELECT set_num, count(*) OVER (PARTITION BY part_num, color_id) AS users
    FROM set_inventories JOIN inventory_parts USING (inventory_id)
    WHERE part_num IS NOT NULL AND color_id IS NOT NULL
    GROUP BY set_num, part_num, color_id
)
SELECT set_num, count(*) AS element_count, count(*) FILTER (users = 1) AS exclusive_count,
    exclusive_count / element_count AS exclusive_share
FROM uses GROUP BY set_num HAVING exclusive_count > 0
"""

SET_SIZE_TREND_SQL = f"""
WITH {ENTITY_CTES}, sized AS (SELECT * FROM distinct_sets WHERE year > 0 AND declared > 0)
SELECT year, count(*) AS set_count,
    quantile_cont(declared, 0.5) AS median_size, quantile_cont(declared, 0.9) AS p90_size,
    (SELECT avg(e.declared) FROM sized e WHERE e.year BETWEEN s.year - 4 AND s.year)
        AS five_year_mean
FROM sized s GROUP BY year
"""

TOP_PARTS_PER_THEME_SQL = f"""
WITH {ENTITY_CTES}
SELECT theme_id,
    row_number() OVER (
        PARTITION BY theme_id ORDER BY count(DISTINCT set_num) DESC, part_num
    )::INT AS rank,
    part_num, count(DISTINCT set_num) AS set_count
FROM set_inventories JOIN inventory_parts USING (inventory_id)
WHERE theme_id IS NOT NULL AND part_num IS NOT NULL
GROUP BY theme_id, part_num
QUALIFY rank <= 10
"""

CATEGORY_MATERIAL_MATRIX_SQL = f"""
WITH catalog AS (
    SELECT part_num, min(part_cat_id) AS part_cat_id,
        {normalize_text_sql("min(part_material)")} AS material
    FROM brick_parts GROUP BY part_num
)
SELECT part_cat_id,
    sum(if(material = 'plastic', quantity, 0))::BIGINT AS plastic,
    sum(if(material = 'rubber', quantity, 0))::BIGINT AS rubber,
    sum(if(material = 'cloth', quantity, 0))::BIGINT AS cloth,
    sum(if(material = 'metal', quantity, 0))::BIGINT AS metal,
    sum(if(material NOT IN ('plastic', 'rubber', 'cloth', 'metal'), quantity, 0))::BIGINT AS other,
    sum(if(material IS NULL, quantity, 0))::BIGINT AS no_material,
    sum(quantity)::BIGINT AS total
FROM inventory_parts LEFT JOIN catalog USING (part_num)
WHERE quantity > 0 GROUP BY part_cat_id
"""

PART_LIFESPANS_SQL = f"""
WITH {ENTITY_CTES},
uses AS (
    SELECT part_num, set_num, year,
        year - lag(year, 1, year) OVER (PARTITION BY part_num ORDER BY year NULLS LAST) AS step
    FROM set_inventories JOIN inventory_parts USING (inventory_id)
)
SELECT part_num, count(DISTINCT set_num) AS set_count, min(year) AS first_year,
    max(year) AS last_year, count(DISTINCT year) AS active_years,
    max(if(step = 0, 0, step - 1)) AS longest_gap
FROM brick_parts LEFT JOIN uses USING (part_num)
WHERE part_num IS NOT NULL GROUP BY part_num
"""

PART_ABC_CLASSES_SQL = """
WITH ranked AS (
    SELECT part_num, sum(quantity) AS pieces, row_number() OVER by_use AS rank,
        sum(sum(quantity)) OVER by_use AS so_far, sum(sum(quantity)) OVER () AS total
    FROM inventory_parts WHERE part_num IS NOT NULL AND quantity > 0 GROUP BY part_num
    WINDOW by_use AS (ORDER BY sum(quantity) DESC, part_num)
)
SELECT part_num, pieces::BIGINT AS pieces, rank, so_far / total AS cumulative_share,
    CASE WHEN (so_far - pieces) * 5 < total * 4 THEN 'A'
        WHEN (so_far - pieces) * 20 < total * 19 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""

COLOR_SHARE_BY_YEAR_SQL = f"""
WITH {ENTITY_CTES},
shares AS (
    SELECT year, color_id, sum(quantity)::BIGINT AS pieces,
        sum(quantity) / sum(sum(quantity)) OVER (PARTITION BY year) AS share
    FROM distinct_sets JOIN current_inventory USING (set_num)
    JOIN inventory_parts USING (inventory_id)
    WHERE year IS NOT NULL AND color_id IS NOT NULL AND quantity > 0
    GROUP BY year, color_id
)
SELECT s.year, s.color_id, c.name AS color_name, s.pieces, s.share, p.share AS previous_share
FROM shares s
LEFT JOIN shares p ON p.color_id = s.color_id AND p.year = s.year - 1
LEFT JOIN distinct_colors c ON c.id = s.color_id
"""

FIGURE_REUSE_SQL = f"""
WITH {ENTITY_CTES}
SELECT fig_num, count(DISTINCT set_num) AS set_count, count(DISTINCT theme_id) AS theme_count,
    min(year) AS first_year, max(year) AS last_year,
    first(set_num ORDER BY year NULLS LAST, set_num) AS debut_set
FROM set_inventories JOIN inventory_minifigs USING (inventory_id)
WHERE fig_num IS NOT NULL GROUP BY fig_num
"""
