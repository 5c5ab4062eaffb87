"""The visit schema shared by the export files, the visit topic and stored tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

VISITOR_ID = "fullVisitorId"
START = "visitStartTime"
PAGE_PATH = "pagePath"


def struct_of(**fields: DataType) -> StructType:
    """Build a struct type with all fields nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def visit_schema(text_type: DataType) -> StructType:
    """Build the visit schema, using ``text_type`` for every text field.

    ``visitStartTime`` is in epoch seconds; a hit's ``time`` is in milliseconds since the visit start.
    """
    return struct_of(
        fullVisitorId=text_type,
        visitStartTime=LongType(),
        device=struct_of(
            browser=text_type,
            deviceCategory=text_type,
            isMobile=BooleanType(),
            operatingSystem=text_type,
        ),
        geoNetwork=struct_of(country=text_type),
        trafficSource=struct_of(source=text_type, referralPath=text_type),
        hits=ArrayType(struct_of(time=LongType(), page=struct_of(pagePath=text_type))),
    )


VISIT_SCHEMA = visit_schema(StringType())
