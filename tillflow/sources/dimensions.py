"""Dimension lists from a seed document: stores, clerks and products.

The seed is one JSON object with the arrays ``Stores``, ``Clerks`` and
``Products``. Ids repeat in it, so each entry keeps its array position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEED_SCHEMA = T.StructType(
    [
        T.StructField("Stores", T.ArrayType(T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType())]))),
        T.StructField(
            "Clerks",
            T.ArrayType(
                T.StructType(
                    [T.StructField("id", T.StringType()), T.StructField("name", T.StringType()), T.StructField("storeId", T.StringType())]
                )
            ),
        ),
        T.StructField(
            "Products",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.StringType()),
                        T.StructField("name", T.StringType()),
                        T.StructField("brand", T.StringType()),
                        T.StructField("category", T.StringType()),
                        T.StructField("price", T.DoubleType()),
                    ]
                )
            ),
        ),
    ]
)

DIMENSION_COLUMNS = ["kind", "pos", "id", "name", "store_id", "brand", "category", "price"]


def read_dimensions(spark: SparkSession, path: str) -> DataFrame:
    """One row per seed entry: kind ('store', 'clerk', 'product'), pos and its fields."""
    seed = spark.read.schema(SEED_SCHEMA).option("multiLine", "true").json(path)
    none = F.lit(None)

    def explode(array: str, kind: str, fields: dict) -> DataFrame:
        rows = seed.select(F.posexplode(array).alias("pos", "e"))
        return rows.select(
            F.lit(kind).alias("kind"),
            F.col("pos").cast("int").alias("pos"),
            F.col("e.id").alias("id"),
            F.col("e.name").alias("name"),
            fields.get("store_id", none).cast("string").alias("store_id"),
            fields.get("brand", none).cast("string").alias("brand"),
            fields.get("category", none).cast("string").alias("category"),
            fields.get("price", none).cast("double").alias("price"),
        )

    return (
        explode("Stores", "store", {})
        .unionByName(explode("Clerks", "clerk", {"store_id": F.col("e.storeId")}))
        .unionByName(
            explode("Products", "product", {"brand": F.col("e.brand"), "category": F.col("e.category"), "price": F.col("e.price")})
        )
    )


def split_dimensions(dims: DataFrame) -> dict[str, DataFrame]:
    """The stores, clerks and products tables of :func:`read_dimensions` output."""
    return {
        "pos_stores": dims.where(F.col("kind") == "store").select("pos", "id", "name"),
        "pos_clerks": dims.where(F.col("kind") == "clerk").select("pos", "id", "name", "store_id"),
        "pos_products": dims.where(F.col("kind") == "product").select("pos", "id", "name", "brand", "category", "price"),
    }


def write_dimension_tables(dims: DataFrame, out_dir: str) -> None:
    """Write the three tables as ``<name>.parquet`` under ``out_dir``; none may exist yet."""
    for name, table in split_dimensions(dims).items():
        table.write.parquet(f"{out_dir.rstrip('/')}/{name}.parquet")
