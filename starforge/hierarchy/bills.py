"""Bills of materials (BOMs) for sets that contain figures and other sets."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.frames import rename_columns
from starforge.operators.joins import split_join
from starforge.operators.paths import expand_quantities
from starforge.plans.entities import (
    ELEMENT_KEY,
    get_current_inventories,
    element_lines,
    is_non_spare,
    has_positive_quantity,
)
from starforge.storage.scratch import (
    materialize,
    ensure_size_stats,
    write_and_reload_with_metric,
)
from starforge.storage.tasks import limit_task_size

logger = logging.getLogger(__name__)


def explode_bills_of_materials(
    inventories: DataFrame,
    part_lines: DataFrame,
    set_lines: DataFrame,
    figure_lines: DataFrame,
    report_path: str,
) -> DataFrame:
    """Sum each inventory owner's quantities by part and color, across all nesting levels.

    Nesting is resolved at the owner level, so the much larger part lines are joined only once, at
    the end. Owners that can reach a containment cycle are excluded and written to ``report_path``.
    """
    current_inventories = materialize(
        get_current_inventories(inventories).drop("version")
    )
    child_lines = rename_columns(set_lines, {"set_num": "target"}).unionByName(
        rename_columns(figure_lines, {"fig_num": "target"})
    )
    owners = rename_columns(current_inventories, {"set_num": "source"})
    descendants, cyclic_owners = expand_quantities(
        split_join(child_lines.filter(has_positive_quantity()), owners, "inventory_id")
    )
    cyclic_owners, cyclic_count = write_and_reload_with_metric(
        cyclic_owners.toDF("set_num"), report_path, F.count("*")
    )
    if cyclic_count:
        logger.warning(
            "%d owners lead into a containment cycle; see %s", cyclic_count, report_path
        )

    direct_inventories = current_inventories.join(
        cyclic_owners, "set_num", "anti"
    ).withColumn("times", F.lit(1))
    nested_inventories = split_join(
        descendants,
        rename_columns(current_inventories, {"set_num": "target"}),
        "target",
    ).select(
        F.col("source").alias("set_num"),
        "inventory_id",
        F.col("quantity").alias("times"),
    )
    required_parts = element_lines(part_lines).filter(
        has_positive_quantity() & is_non_spare()
    )
    boms = (
        split_join(
            required_parts,
            ensure_size_stats(direct_inventories.unionByName(nested_inventories)),
            "inventory_id",
        )
        .groupBy("set_num", *ELEMENT_KEY)
        .agg(F.sum(F.col("quantity") * F.col("times")).alias("quantity"))
    )
    with limit_task_size(boms):
        return materialize(boms)
