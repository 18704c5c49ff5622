"""DuckDB reference queries that the tests use to verify the hierarchy jobs."""

from starforge.plans.sql import ENTITY_CTES

_THEME_NODES_CTE = """
nodes AS (
    SELECT id, min(parent_id) AS parent_id, min(name) AS name
    FROM themes WHERE id IS NOT NULL GROUP BY id
)"""

SET_THEME_PATHS_SQL = f"""
WITH RECURSIVE {ENTITY_CTES}, {_THEME_NODES_CTE},
paths AS (
    SELECT id AS theme_id, id AS root_id, name AS root_name, 0 AS depth, id::VARCHAR AS path
    FROM nodes WHERE parent_id IS NULL OR parent_id NOT IN (SELECT id FROM nodes)
    UNION ALL
    SELECT id, root_id, root_name, depth + 1, path || '/' || id
    FROM paths JOIN nodes ON parent_id = theme_id
)
SELECT set_num, theme_id, root_id, root_name, depth, path
FROM distinct_sets LEFT JOIN paths USING (theme_id)
"""

THEME_SUBTREE_TOTALS_SQL = f"""
WITH RECURSIVE {ENTITY_CTES}, {_THEME_NODES_CTE},
subtrees AS (
    SELECT id AS top, id AS member FROM nodes
    UNION
    SELECT top, id FROM subtrees JOIN nodes ON parent_id = member
)
SELECT top AS theme_id, count(DISTINCT member) AS theme_count,
    count(DISTINCT s.set_num) FILTER (member = top) AS own_sets,
    count(DISTINCT s.set_num) AS set_count, count(DISTINCT l.part_num) AS part_kinds
FROM subtrees
LEFT JOIN distinct_sets s ON s.theme_id = member
LEFT JOIN inventories i ON i.set_num = s.set_num
LEFT JOIN inventory_parts l ON l.inventory_id = i.id
GROUP BY top
"""

EXPLODE_SET_PARTS_SQL = f"""
WITH RECURSIVE {ENTITY_CTES},
edges AS (
    SELECT c.set_num AS owner, n.member, n.quantity
    FROM current_inventory c
    JOIN (
        SELECT inventory_id, set_num AS member, quantity FROM inventory_sets
        UNION ALL
        SELECT inventory_id, fig_num, quantity FROM inventory_minifigs
    ) n USING (inventory_id)
    WHERE n.member IS NOT NULL AND n.quantity > 0
),
reach AS (
    SELECT owner, member FROM edges
    UNION
    SELECT r.owner, e.member FROM reach r JOIN edges e ON e.owner = r.member
),
unfolded AS (
    SELECT set_num AS owner, set_num AS member, 1::BIGINT AS times FROM current_inventory
    WHERE set_num NOT IN (
        SELECT owner FROM reach WHERE member IN (SELECT member FROM reach WHERE owner = member)
    )
    UNION ALL
    SELECT u.owner, e.member, u.times * e.quantity
    FROM unfolded u JOIN edges e ON e.owner = u.member
)
SELECT owner AS set_num, part_num, color_id, sum(times * quantity)::BIGINT AS quantity
FROM unfolded
JOIN current_inventory c ON c.set_num = member
JOIN inventory_parts USING (inventory_id)
WHERE quantity > 0 AND is_spare IS NOT TRUE AND part_num IS NOT NULL AND color_id IS NOT NULL
GROUP BY ALL
"""

PART_FAMILIES_SQL = """
WITH RECURSIVE
links AS (
    SELECT unnest([child_part_num, parent_part_num]) AS part_num,
        unnest([parent_part_num, child_part_num]) AS other
    FROM part_relationships
    WHERE rel_type IN ('M', 'A') AND child_part_num IS NOT NULL AND parent_part_num IS NOT NULL
),
reach AS (
    SELECT part_num, part_num AS smaller FROM links
    UNION
    SELECT other, smaller FROM reach JOIN links USING (part_num) WHERE smaller < other
)
SELECT part_num, min(smaller) AS family, count(*) OVER (PARTITION BY min(smaller)) AS family_size
FROM reach GROUP BY part_num
"""

PART_ANCESTORS_SQL = """
WITH RECURSIVE
links AS (
    SELECT DISTINCT child_part_num AS child, parent_part_num AS parent FROM part_relationships
    WHERE rel_type IN ('P', 'T', 'B') AND child_part_num <> parent_part_num
),
reach (part_num, ancestor, hops) USING KEY (part_num, ancestor) AS (
    SELECT child, parent, 1 FROM links
    UNION ALL
    SELECT DISTINCT r.part_num, l.parent, r.hops + 1
    FROM reach r JOIN links l ON l.child = r.ancestor
    ANTI JOIN recurring.reach k ON k.part_num = r.part_num AND k.ancestor = l.parent
)
SELECT *, ancestor NOT IN (SELECT child FROM links) AS is_base FROM reach WHERE part_num <> ancestor
"""
