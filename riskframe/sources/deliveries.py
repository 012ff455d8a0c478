"""Read delivered application CSV files, tracking each record's source file and line number."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    from_csv,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from riskframe.functions.values import DECIMAL_PATTERN, quoted
from riskframe.operators.hygiene import has_unknown_gender
from riskframe.operators.lookup import lookup_join
from riskframe.sources import files
from riskframe.sources.contract import TARGET, ColumnContract

STATUS_KEPT = "kept"


def _read_text(reader, spark: SparkSession, folder: str) -> DataFrame:
    files.require(spark, folder, "application deliveries")
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        lit(files.qualify_path(spark, folder)).alias("folder_uri"),
        col("_metadata.file_path").alias("file_uri"),
        col("_metadata.file_block_start").alias("block_start"),
        col("_metadata.file_block_length").alias("block_length"),
        col("value").alias("line_text"),
    )


def _relative_file_name() -> Column:
    """Return the file path relative to the folder, so names in different subfolders do not collide."""
    relative_path_sql = (
        "substr(parse_url(file_uri, 'PATH'), length(parse_url(folder_uri, 'PATH')) + 2)"
    )
    encoded_name_sql = (
        f"coalesce(nullif({relative_path_sql}, ''), split_part(file_uri, '/', -1))"
    )
    return expr(f"url_decode(replace({encoded_name_sql}, '+', '%2B'))")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read one CSV file, or all files under a folder, as ``file_name, line_no, line_text``."""
    return add_line_numbers(_read_text(spark.read, spark, folder))


def stream_text(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a folder of deliveries as a stream. Pass each micro-batch to ``add_line_numbers``."""
    return _read_text(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch), spark, folder
    )


def add_line_numbers(text_df: DataFrame) -> DataFrame:
    """Add per-file line numbers to text read in parallel blocks, without shuffling the lines.

    A first pass counts the lines in each block. A line's number is then its position within its
    block plus the line count of the preceding blocks in the same file.
    """
    block_keys = ["file_uri", "block_start", "block_length", "task"]
    indexed_df = text_df.withColumns(
        {"task": spark_partition_id(), "position": monotonically_increasing_id()}
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_uri").orderBy("block_start")
    )
    block_offsets_df = (
        indexed_df.groupBy("folder_uri", *block_keys)
        .agg(count("*").alias("lines"), F.max("position").alias("last"))
        .withColumn("shift", cumulative_lines - col("last"))
        .withColumn("file_name", _relative_file_name())
        .drop("folder_uri")
    )
    return lookup_join(
        indexed_df, block_offsets_df, block_keys, ["position"], "left"
    ).selectExpr(
        "file_name",
        """if(last - position between 0 and lines - 1, position + shift,
              raise_error('The deliveries changed while they were read.')) as line_no""",
        "trim(trailing char(13) from line_text) as line_text",
    )


def expected_header(contract: ColumnContract) -> str:
    return ",".join(name.upper() for name in contract.kinds)


def get_files_with_valid_header(
    lines_df: DataFrame, contract: ColumnContract
) -> DataFrame:
    """Return the ``file_name`` of each file whose header exactly matches the contract's columns."""
    valid_headers_df = lines_df.filter(
        (col("line_no") == 1) & (col("line_text") == expected_header(contract))
    )
    return valid_headers_df.select("file_name", lit(True).alias("header_ok")).distinct()


def parse_records(
    lines_df: DataFrame, contract: ColumnContract, headers_in: DataFrame | None = None
) -> DataFrame:
    """Parse lines into records with file name, line number, ``status``, typed columns and ``raw`` strings.

    Numeric fields are cast to double, or set to null if they are not finite decimals. The status is
    'bad_header', 'malformed', 'no_target', 'xna_gender' or 'kept'; the first two have null values.
    If ``lines_df`` contains partial files, pass their header lines as ``headers_in``.
    """
    records_df = lines_df.filter("line_no != 1 and line_text != ''")
    valid_files_df = get_files_with_valid_header(
        lines_df if headers_in is None else headers_in, contract
    )
    records_df = lookup_join(
        records_df, valid_files_df, ["file_name"], ["line_no"], "left"
    )
    unquoted_text_sql = """regexp_replace(line_text, '"[^"]*"', '')"""
    parse_error_sql = f"""case
        when header_ok is null then 'bad_header'
        when {_count_char_sql("line_text", '"')} % 2 = 1 then 'malformed'
        when {_count_char_sql("line_text", ",")} < {len(contract.kinds)} then null
        when {_count_char_sql(unquoted_text_sql, ",")} >= {len(contract.kinds)} then 'malformed' end"""
    raw_fields = from_csv(
        expr("if(fault is null, line_text, null)"),
        ", ".join(f"{quoted(name)} string" for name in contract.kinds),
        {"escape": '"', "unescapedQuoteHandling": "STOP_AT_DELIMITER"},
    )
    typed_df = (
        records_df.withColumn("fault", expr(parse_error_sql))
        .withColumn("raw", raw_fields)
        .selectExpr(
            "file_name",
            "line_no",
            "fault",
            "raw",
            *map(_cast_column_sql, contract.kinds.items()),
        )
    )
    quality_status = (
        when(col(TARGET).isNull(), "no_target")
        .when(has_unknown_gender(), "xna_gender")
        .otherwise(STATUS_KEPT)
    )
    return typed_df.withColumn("status", coalesce("fault", quality_status)).drop(
        "fault"
    )


def _count_char_sql(text_sql: str, character: str) -> str:
    return (
        f"(octet_length({text_sql}) - octet_length(replace({text_sql}, '{character}')))"
    )


def _cast_column_sql(column: tuple[str, str]) -> str:
    name, kind = quoted(column[0]), column[1]
    if kind == "text":
        return f"if(raw.{name} = '', null, raw.{name}) as {name}"
    cast_sql = f"try_cast(raw.{name} as double)"
    is_decimal_sql = f"raw.{name} rlike r'^{DECIMAL_PATTERN}\\z'"
    return f"if({is_decimal_sql} and abs({cast_sql}) < double('inf'), {cast_sql}, null) as {name}"
