"""Tables with explicit schemas. Each input is a file or directory named ``<name>.parquet`` in the data directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerlake import schemas

TABLE_SCHEMAS = {
    "listing_pages": schemas.LISTING_PAGES,
    "detail_pages": schemas.DETAIL_PAGES,
    "raw_listings": schemas.RAW,
    "enriched_offers": schemas.ENRICHED,
    "offer_history": schemas.CURATED,
    "curated_batches": schemas.CURATED_BATCHES,
    "class_rules": schemas.CLASS_RULES,
    "tech_aliases": schemas.TECH_ALIASES,
    "title_labels": schemas.TITLE_LABELS,
    "pages": schemas.WEB_PAGES,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Unknown columns are ignored and missing ones are null."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema`` by column name, dropping extra columns and filling missing ones with null."""
    # ``DataFrame.to`` would rebuild every array element by element, even if it already has the right type.
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    casts = {
        field.name: (
            df[field.name] if field.name.lower() in source_types else lit(None)
        ).cast(field.dataType)
        for field in schema
        if source_types.get(field.name.lower()) != field.dataType
    }
    return df.withColumns(casts).selectExpr(*(f"`{name}`" for name in schema.names))


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a job report. Using Arrow avoids starting a Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_small_df(spark, [], schema)
