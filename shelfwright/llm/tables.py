"""Read the tables in a corpus directory and validate their required columns."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.schemas import SchemaError

TABLES = {
    "documents": ("doc_id", "text", "source"),
    "labels": ("doc_id", "quality"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding", "label"),
}


def read_table(spark: SparkSession, corpus_path: str, table_name: str) -> DataFrame:
    """Read all columns of `<table_name>.parquet`, raising `SchemaError` if a required column is missing."""
    df = spark.read.parquet(f"{corpus_path}/{table_name}.parquet")
    missing_cols = [name for name in TABLES[table_name] if name not in df.columns]
    if missing_cols:
        raise SchemaError(
            f"table {table_name} lacks the columns {', '.join(missing_cols)}"
        )
    return df
