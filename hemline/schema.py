"""Product listing schemas for each layer of the data lake."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
DOUBLE = DoubleType()
BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def struct_of(base: StructType | None = None, /, **types: DataType) -> StructType:
    """Build a schema from ``base``, if given, plus one nullable field per keyword argument."""
    new_fields = [StructField(name, data_type) for name, data_type in types.items()]
    return StructType([*(base or []), *new_fields])


# Raw upload columns. Their order is also used to break ties between equally recent records.
TEXT_COLUMNS = (
    "_id",
    "pid",
    "title",
    "brand",
    "category",
    "sub_category",
    "actual_price",
    "selling_price",
    "description",
    "discount",
    "average_rating",
    "out_of_stock",
    "seller",
    "product_details",
    "crawled_at",
    "url",
    "images",
)

# The key and the columns parsed in bronze. An upload missing any of them cannot be loaded.
REQUIRED_COLUMNS = (
    "pid",
    "actual_price",
    "selling_price",
    "average_rating",
    "out_of_stock",
    "crawled_at",
)

LISTING_TEXT = struct_of(**dict.fromkeys(TEXT_COLUMNS, STRING))

RAW_LISTINGS = struct_of(LISTING_TEXT, upload_date=DATE)

RAW_FILES = struct_of(
    file_id=BIGINT, file_name=STRING, uploaded_at=TIMESTAMP, content=BinaryType()
)

BRONZE = struct_of(
    _id=STRING,
    pid=STRING,
    title=STRING,
    brand=STRING,
    category=STRING,
    sub_category=STRING,
    actual_price=STRING,
    selling_price=STRING,
    description=STRING,
    discount=STRING,
    average_rating=STRING,
    average_rating_num=DOUBLE,
    out_of_stock=STRING,
    out_of_stock_bool=BOOLEAN,
    seller=STRING,
    product_details=STRING,
    crawled_at=STRING,
    crawled_ts=TIMESTAMP,
    url=STRING,
    images=STRING,
    actual_price_num=DOUBLE,
    selling_price_num=DOUBLE,
    ingestion_date=DATE,
)

SILVER = struct_of(
    BRONZE,
    brand_norm=STRING,
    category_norm=STRING,
    details_map=MapType(STRING, STRING),
    discount_ratio=DOUBLE,
    is_discounted=BOOLEAN,
    discount_num=DOUBLE,
    etl_updated_ts=TIMESTAMP,
)
