"""Clean, deduplicate, label and split the descriptions in the raw loan listing."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    lit,
    md5,
    nullif,
    size,
    sort_array,
    struct,
)

from riskframe.functions.values import md5_hash60
from riskframe.operators import sampling, texts
from riskframe.operators.sampling import SEED
from riskframe.operators.texts import MIN_CLASS_SIZE
from riskframe.plans import job
from riskframe.runtime import materialize, make_scratch_path, spread
from riskframe.sources.listing import read_listing
from riskframe.sources.outputs import Output, write_table, write_tables
from riskframe.sources.tables import read_table

RESIDUAL_PREFIX_PATTERN = r"(?U)added on \d{1,2}/\d{1,2}/\d{2}"
RESIDUAL_MARKUP = "<br"


@job
def reduce_descriptions(
    spark: SparkSession,
    listing: str,
    *,
    text_column: str = "description",
    output: str | None = None,
) -> DataFrame:
    """Extract the raw description and purpose from a CSV listing, dropping loans with no description.

    The listing is not read if ``output`` already contains a committed result.
    """
    store = Output(spark, output)
    if not store.commits:
        descriptions_df = read_listing(spark, listing).select(
            col(text_column).alias("description"),
            nullif("purpose", lit("")).alias("purpose"),
        )
        store.publish(descriptions=descriptions_df.filter("description != ''"))
    return store.read("descriptions")


@job
def clean_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip HTML entities, date prefixes and markup from each loan's description."""
    loans_df = read_table(spark, data_dir, "loan_descriptions").select(
        "loan_id", "purpose", "description"
    )
    return texts.clean_loans(spread(loans_df)).distinct()


@job
def description_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the texts with conflicting purpose labels, which are dropped during curation."""
    return (
        clean_descriptions(spark, data_dir)
        .groupBy("clean_text")
        .agg(
            count("*").alias("n_loans"),
            sort_array(collect_set("label")).alias("labels"),
        )
        .select("clean_text", "n_loans", size("labels").alias("n_labels"), "labels")
        .filter("n_labels > 1")
    )


def _load_labelled_texts(
    spark: SparkSession, data_dir: str, min_class_size: int
) -> DataFrame:
    labelled_df = texts.deduplicate_by_text(clean_descriptions(spark, data_dir)).filter(
        "label is not null"
    )
    return texts.merge_rare_labels(labelled_df, min_class_size)


def split_texts(
    spark: SparkSession, data_dir: str, min_class_size: int, seed: int
) -> DataFrame:
    examples_df = _load_labelled_texts(spark, data_dir, min_class_size).select(
        "clean_text", "label"
    )
    return sampling.assign_train_val_test_split(
        sampling.add_stratified_order(examples_df, "clean_text", "label", seed)
    )


@job
def curate_descriptions(
    spark: SparkSession,
    data_dir: str,
    *,
    min_class_size: int = MIN_CLASS_SIZE,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Clean, deduplicate and split the descriptions 70/15/15, with no overlap between splits.

    Publishes ``texts``, partitioned by split, along with the ``class_sizes`` and ``split_sizes`` reports.
    """
    curated_df = split_texts(spark, data_dir, min_class_size, seed)
    with Output(spark, output).commit() as commit_dir:
        curated_df = write_table(curated_df, f"{commit_dir}/texts", ["split"])
        write_tables(
            commit_dir,
            class_sizes=curated_df.groupBy("label").agg(count("*").alias("n_texts")),
            split_sizes=curated_df.groupBy("split").agg(count("*").alias("n_texts")),
        )
    return curated_df


@job
def description_split_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    curated: str | None = None,
    min_class_size: int = MIN_CLASS_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Report the size, class count, overlap with other splits and fingerprint of each curated split.

    ``curated`` is the output path of ``curate_descriptions``; if omitted, that job is run first. A changed
    fingerprint means that earlier model scores were measured on a different set of texts.
    """
    if curated is None:
        curated = make_scratch_path(spark, "curated")
        curate_descriptions(
            spark, data_dir, min_class_size=min_class_size, seed=seed, output=curated
        )
    texts_df = Output(spark, curated).read(
        "texts", "clean_text string, label string, split string"
    )
    return _audit_splits(texts_df, []).select(
        "split", "n_texts", "n_labels", "n_shared", "fingerprint"
    )


def _audit_splits(texts_df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute row, class, blank, duplicate and overlap counts and a fingerprint per group and split.

    Texts are hashed and duplicates are pre-aggregated before the shuffle to reduce its size.
    """
    text = coalesce("clean_text", lit(""))
    split_keys = [*group_cols, "split"]
    grouped = texts_df.groupBy(
        *split_keys, "label", md5(text).alias("digest"), md5_hash60(text).alias("hash")
    )
    counts_df = grouped.agg(
        count("*").alias("n"), count_if(text == "").alias("n_blank")
    )
    digest_window = Window.partitionBy(*group_cols, "digest")
    split_struct = struct("split")
    flags = {
        "shared": F.min(split_struct).over(digest_window)
        != F.max(split_struct).over(digest_window),
        "first": ~lag(split_struct)
        .over(digest_window.orderBy("split"))
        .eqNullSafe(split_struct),
    }
    return (
        counts_df.withColumns(flags)
        .groupBy(*split_keys)
        .agg(
            F.sum("n").alias("n_texts"),
            count_distinct("label").alias("n_labels"),
            expr("sum(if(label is null, n, 0)) as n_unlabelled"),
            F.sum("n_blank").alias("n_blank"),
            expr("sum(n) - count_if(first) as n_repeated"),
            expr("count_if(first and shared) as n_shared"),
            expr("bit_xor(if(first, hash, 0)) as fingerprint"),
        )
    )


@job
def published_release_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each split of every published corpus release against that corpus's first release.

    A split passes if it has no unlabelled, blank, duplicate or overlapping texts and contains the same
    set of texts as in the first release. Splits missing from a later release are reported with zero texts.
    """
    release_keys = ["corpus_id", "release_no"]
    published_df = read_table(spark, data_dir, "published_texts")
    audit_df = materialize(_audit_splits(published_df, release_keys))
    releases_df = audit_df.select(*release_keys).distinct()
    first_releases_df = releases_df.groupBy("corpus_id").agg(
        F.min("release_no").alias("release_no")
    )
    baseline_df = audit_df.join(first_releases_df, release_keys).selectExpr(
        "corpus_id", "split", "fingerprint as recorded"
    )
    combined_df = audit_df.unionByName(
        releases_df.join(baseline_df, "corpus_id"), allowMissingColumns=True
    )
    agg_exprs = (
        F.max(name).alias(name)
        for name in combined_df.drop(*release_keys, "split").columns
    )
    comparison_df = combined_df.groupBy(*release_keys, "split").agg(*agg_exprs)
    passes_audit = expr(
        "n_unlabelled + n_blank + n_repeated + n_shared = 0 and not drifted"
    )
    drift_df = comparison_df.withColumn(
        "drifted", expr("not fingerprint <=> recorded")
    ).drop("recorded")
    return drift_df.fillna(0).withColumn("passed", passes_audit)


@job
def description_curation_audit(
    spark: SparkSession, data_dir: str, *, min_class_size: int = MIN_CLASS_SIZE
) -> DataFrame:
    """Report the size, loan count, merged text count and residual markup of each curated class."""
    text = col("clean_text")
    class_stats_df = materialize(
        _load_labelled_texts(spark, data_dir, min_class_size)
        .groupBy("label")
        .agg(
            count("*").alias("n_texts"),
            F.sum("n_loans").alias("n_loans"),
            count_if("merged").alias("n_merged"),
            count_if(text.rlike(RESIDUAL_PREFIX_PATTERN)).alias("n_prefix_left"),
            count_if(text.contains(RESIDUAL_MARKUP)).alias("n_markup_left"),
        )
    )
    return class_stats_df.select(
        "label",
        "n_texts",
        (col("n_texts") / class_stats_df.agg(F.sum("n_texts")).scalar()).alias("share"),
        "n_loans",
        "n_merged",
        "n_prefix_left",
        "n_markup_left",
        expr("n_prefix_left + n_markup_left = 0 as passed"),
    )
