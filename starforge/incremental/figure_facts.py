"""Figure fact table that handles late-arriving and updated dimension records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.incremental.figures import get_latest_records
from starforge.operators.joins import split_join
from starforge.schemas import BIGINT, BOOLEAN, STRING, TIMESTAMP, schema_of
from starforge.sources.versioned import KeyedTable

_RECENCY_COLUMNS = ("last_modified", "set_url")
_FACT_COLUMNS = ("inventory_id", "fig_num", "quantity", "set_url", "last_modified")
_STORED_FACT_SCHEMA = schema_of(
    inventory_id=BIGINT,
    fig_num=STRING,
    quantity=BIGINT,
    set_url=STRING,
    last_modified=TIMESTAMP,
    has_figure=BOOLEAN,
    last_action=STRING,
    patched_in=BIGINT,
)


class FigureFacts:
    """A fact table with one row per figure line, enriched with the figure's latest attributes."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, _STORED_FACT_SCHEMA, ["fig_num"])

    def build(self, lines: DataFrame, figures: DataFrame) -> None:
        """Rebuild the table. Unmatched lines have null figure attributes until they are patched."""
        facts = split_join(
            lines, _get_latest_figures(figures), "fig_num", "left"
        ).select(
            *lines.columns,
            "figure.*",
            F.col("figure").isNotNull().alias("has_figure"),
            F.lit(None).cast("string").alias("last_action"),
            F.lit(None).cast("long").alias("patched_in"),
        )
        self.table.replace(facts)

    def patch(self, records: DataFrame) -> DataFrame:
        """Update only the lines whose figure is newly matched or has a strictly newer record.

        Returns the full updated table with an ``action`` column: filled, updated or kept.
        """
        version = self.table.version() + 1
        was_unmatched = ~F.col("has_figure")
        updates = (
            split_join(self.table.read(), _get_latest_figures(records), "fig_num")
            .filter(was_unmatched | (F.col("figure") > F.struct(*_RECENCY_COLUMNS)))
            .withColumns(
                {
                    **{name: F.col("figure")[name] for name in _RECENCY_COLUMNS},
                    "last_action": F.when(was_unmatched, "filled").otherwise("updated"),
                    "has_figure": F.lit(True),
                    "patched_in": F.lit(version).cast("long"),
                }
            )
        )
        self.table.commit(updates, version)
        action = F.when(F.col("patched_in") == version, F.col("last_action")).otherwise(
            "kept"
        )
        return self.table.read().select(*_FACT_COLUMNS, action.alias("action"))


def _get_latest_figures(records: DataFrame) -> DataFrame:
    return get_latest_records(records, _RECENCY_COLUMNS).select(
        F.col("set_num").alias("fig_num"), F.struct(*_RECENCY_COLUMNS).alias("figure")
    )
