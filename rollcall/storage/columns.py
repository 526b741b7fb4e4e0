"""Schemas defined as plain dictionaries mapping column names to Spark SQL types."""

from pyspark.sql import DataFrame, SparkSession

Schema = dict[str, str]


def text_columns(*names: str) -> Schema:
    return dict.fromkeys(names, "string")


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def empty_query_sql(schema: Schema) -> str:
    """A query that has the columns and no rows."""
    null_columns_sql = ", ".join(
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in schema.items()
    )
    return f"SELECT {null_columns_sql} LIMIT 0"


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame in a form that lets the optimizer eliminate joins and unions with it."""
    return spark.sql(empty_query_sql(schema))
