"""Brute-force DuckDB reference queries that the mining jobs are tested against."""

_BASKETS_CTE = """
baskets AS (
    SELECT DISTINCT inventory_id, part_num FROM inventory_parts
    WHERE inventory_id IS NOT NULL AND part_num IS NOT NULL
),
everything AS (SELECT count(DISTINCT inventory_id) AS all_baskets FROM baskets)"""

_ELEMENT_LINES_CTE = """
element_lines AS (
    SELECT * FROM inventory_parts
    WHERE inventory_id IS NOT NULL AND part_num IS NOT NULL AND color_id IS NOT NULL
)"""

FREQUENT_PART_BUNDLES_SQL = f"""
WITH RECURSIVE {_BASKETS_CTE},
holders AS (
    SELECT DISTINCT inventory_id, []::VARCHAR[] AS bundle, all_baskets FROM baskets, everything
    UNION ALL
    SELECT inventory_id, list_append(bundle, part_num), all_baskets
    FROM holders JOIN baskets USING (inventory_id)
    WHERE len(bundle) = 0 OR part_num > bundle[-1]
    QUALIFY count(*) OVER (PARTITION BY bundle, part_num) * 20 >= greatest(400, all_baskets)
)
SELECT bundle, len(bundle)::INT AS bundle_size, count(*) AS baskets
FROM holders WHERE len(bundle) > 1 GROUP BY bundle
"""

PART_PAIR_AFFINITY_SQL = f"""
WITH {_BASKETS_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY part_num) AS support FROM baskets)
SELECT a.part_num AS part_a, b.part_num AS part_b, count(*) AS together,
    a.support AS baskets_a, b.support AS baskets_b,
    count(*) * (FROM everything) / (a.support * b.support) AS lift
FROM counted a JOIN counted b ON a.inventory_id = b.inventory_id AND a.part_num < b.part_num
GROUP BY a.part_num, b.part_num, a.support, b.support
HAVING count(*) >= 10
"""

IDENTICAL_INVENTORIES_SQL = f"""
WITH {_ELEMENT_LINES_CTE},
contents AS (
    SELECT inventory_id, list((part_num, color_id, total) ORDER BY part_num, color_id) AS content
    FROM (
        SELECT inventory_id, part_num, color_id, sum(quantity) AS total FROM element_lines
        WHERE quantity > 0 AND is_spare IS NOT TRUE GROUP BY ALL
    )
    GROUP BY inventory_id
)
SELECT inventory_id, min(inventory_id) OVER alike AS group_id, count(*) OVER alike AS group_size,
    len(content) AS element_count
FROM contents
WINDOW alike AS (PARTITION BY content)
QUALIFY group_size > 1
"""

SIMILAR_INVENTORIES_SQL = f"""
WITH {_ELEMENT_LINES_CTE},
members AS (
    SELECT inventory_id, part_num, color_id, count(*) OVER (PARTITION BY inventory_id) AS size
    FROM element_lines GROUP BY inventory_id, part_num, color_id QUALIFY size >= 5
)
SELECT a.inventory_id AS id_a, b.inventory_id AS id_b, count(*) AS shared,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a JOIN members b USING (part_num, color_id)
WHERE a.inventory_id < b.inventory_id
GROUP BY a.inventory_id, b.inventory_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
"""

BUILDABLE_INVENTORIES_SQL = f"""
WITH {_ELEMENT_LINES_CTE},
contents AS (
    SELECT inventory_id, part_num, color_id, sum(quantity) AS stock,
        sum(quantity) FILTER (is_spare IS NOT TRUE) AS need
    FROM element_lines WHERE quantity > 0 GROUP BY ALL
),
totals AS (
    SELECT *, sum(stock) OVER whole AS stocked, sum(need) OVER whole AS needed,
        count(need) OVER whole AS kinds
    FROM contents WINDOW whole AS (PARTITION BY inventory_id)
)
SELECT t.inventory_id AS target_id, d.inventory_id AS donor_id, t.needed::BIGINT AS needed,
    (d.stocked - t.needed)::BIGINT AS left_over
FROM totals t JOIN totals d USING (part_num, color_id)
WHERE t.kinds >= 10 AND t.inventory_id <> d.inventory_id AND d.stock >= t.need
GROUP BY t.inventory_id, d.inventory_id, t.needed, t.kinds, d.stocked
HAVING count(*) = t.kinds
"""
