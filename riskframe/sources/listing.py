"""Reader for the published loan listing: a CSV, usually compressed, with multiline quoted fields."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.sources import files

# Quotes are escaped by doubling and backslashes are literal. Setting lineSep explicitly stops the
# parser from normalising carriage returns inside fields.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_listing(spark: SparkSession, path: str) -> DataFrame:
    """Read the loan listing with all columns as strings.

    Multiline CSV is not splittable, so large listings should be delivered as multiple files.
    """
    files.require(spark, path, "loan listing")
    first_line = spark.read.text(path, lineSep="\n").first()
    line_sep = "\r\n" if first_line and first_line.value.endswith("\r") else "\n"
    return spark.read.options(**CSV_OPTIONS).csv(
        path, lineSep=line_sep, enforceSchema=False
    )
