"""Synthetic applications that conform to a contract, for testing a deployment without real data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, when

from riskframe.functions.values import uniform
from riskframe.sources.contract import ID, TARGET, FeatureGroups


def generate_synthetic_applications(
    spark: SparkSession, inputs: FeatureGroups, num_rows: int, seed: int = 0
) -> DataFrame:
    """Generate random applications.

    Numeric columns range from 1 to 100, binary columns and the target are 0 or 1, and categorical
    columns are 'A' or 'B'.
    """

    def generate_column(name: str, group: str) -> Column:
        random_value = uniform(lit(seed), lit(name), "id")
        if group == "categorical":
            return when(random_value < 0.5, "A").otherwise("B")
        return (
            1 + 99 * random_value
            if group == "numeric"
            else floor(2 * random_value).cast("double")
        )

    return spark.range(num_rows).select(
        col("id").alias(ID),
        generate_column(TARGET, "binary").cast("long").alias(TARGET),
        *(generate_column(name, group).alias(name) for name, group in inputs.pairs),
    )
