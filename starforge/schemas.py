"""Explicit schemas for the source tables and the star schema.

The source has no constraints: any column may be null, any key may be duplicated and any foreign
key may be orphaned. Explicit types avoid schema inference on every read and keep keys such as
``0042`` as strings.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SQL_TABLES = {
    "inventories": schema_of(id=BIGINT, version=BIGINT, set_num=STRING),
    "inventory_parts": schema_of(
        inventory_id=BIGINT,
        part_num=STRING,
        color_id=BIGINT,
        quantity=BIGINT,
        is_spare=BOOLEAN,
        img_url=STRING,
    ),
    "inventory_minifigs": schema_of(
        inventory_id=BIGINT, fig_num=STRING, quantity=BIGINT
    ),
    "inventory_sets": schema_of(inventory_id=BIGINT, set_num=STRING, quantity=BIGINT),
    "brick_parts": schema_of(
        part_num=STRING, name=STRING, part_cat_id=BIGINT, part_material=STRING
    ),
    "part_categories": schema_of(id=BIGINT, name=STRING),
    "part_relationships": schema_of(
        rel_type=STRING, child_part_num=STRING, parent_part_num=STRING
    ),
    "colors": schema_of(
        row_pos=BIGINT,
        id=BIGINT,
        name=STRING,
        rgb=STRING,
        is_trans=BOOLEAN,
        num_parts=BIGINT,
        num_sets=BIGINT,
        y1=BIGINT,
        y2=BIGINT,
    ),
    "brick_sets": schema_of(
        set_num=STRING,
        name=STRING,
        year=BIGINT,
        theme_id=BIGINT,
        num_parts=BIGINT,
        img_url=STRING,
    ),
    "themes": schema_of(id=BIGINT, name=STRING, parent_id=BIGINT),
}

FIGURE_RECORD_SCHEMA = schema_of(
    set_num=STRING,
    name=STRING,
    num_parts=BIGINT,
    set_img_url=STRING,
    set_url=STRING,
    last_modified_dt=STRING,
)

API_RESPONSE_SCHEMA = schema_of(
    response_id=BIGINT,
    listing_id=BIGINT,
    url=STRING,
    fetched_at=TIMESTAMP,
    status=INT,
    retry_after=STRING,
    body=STRING,
)

STAGED_TABLES = {**SQL_TABLES, "minifigs": FIGURE_RECORD_SCHEMA}
TABLES = {**STAGED_TABLES, "api_responses": API_RESPONSE_SCHEMA}

STAR_SCHEMA = {
    "dimension_sets": schema_of(
        setNum=STRING,
        setName=STRING,
        year=BIGINT,
        themeId=BIGINT,
        numParts=BIGINT,
        imageUrl=STRING,
    ),
    "dimension_colors": schema_of(
        colorId=BIGINT,
        colorName=STRING,
        rgb=STRING,
        isTransparent=BOOLEAN,
        numParts=BIGINT,
        numSets=BIGINT,
        year1=BIGINT,
        year2=BIGINT,
    ),
    "dimension_parts": schema_of(
        partName=STRING,
        partNumber=STRING,
        partCategoryId=BIGINT,
        partCategoryName=STRING,
        partMaterial=STRING,
        relationshipType=STRING,
        relationshipTypeDesc=STRING,
    ),
    "ft_inv_minifigs": schema_of(
        inventory_id=BIGINT,
        fig_num=STRING,
        quantity=BIGINT,
        set_num=STRING,
        set_url=STRING,
        last_modified=TIMESTAMP,
    ),
    "ft_inv_sets": schema_of(
        inventory_id=BIGINT,
        setnum=STRING,
        num_parts=BIGINT,
        set_img_url=STRING,
        quantity=BIGINT,
    ),
    "ft_inv_parts": schema_of(
        inventory_id=BIGINT,
        part_num_id=STRING,
        color_id=BIGINT,
        quantity=BIGINT,
        is_spare=BOOLEAN,
        img_url=STRING,
    ),
}
