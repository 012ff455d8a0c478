"""Class imbalance handling: class weights and SMOTE oversampling."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, when, xxhash64

from riskframe.functions.values import uniform
from riskframe.operators.neighbours import nearest_neighbours
from riskframe.operators.ordered import add_row_number
from riskframe.operators.sampling import SEED
from riskframe.runtime import materialize
from riskframe.sources.contract import ID, TARGET

SMOTE_NEIGHBOURS = 5
SYNTHETIC_ROWS_PER_TASK = 250_000
RUN_ROWS = 4_096


class ClassSizes(NamedTuple):
    """Row counts per class for a binary target, indexed by label."""

    negatives: int
    positives: int

    @classmethod
    def of(cls, df: DataFrame) -> "ClassSizes":
        return cls(
            *df.agg(*(count_if(col(TARGET) == label) for label in (0, 1))).first()
        )

    @property
    def rare_target(self) -> int:
        return int(self.positives <= self.negatives)

    def balanced_weights(self) -> tuple[float, float]:
        """Return class weights that give each class a total weight of half the row count."""
        return tuple(sum(self) / (2 * max(size, 1)) for size in self)

    def positive_weights(self) -> tuple[float, float]:
        """Return class weights that upweight the positives to match the total of the unweighted negatives."""
        return 1.0, self.negatives / max(self.positives, 1)


def class_weight_column(weights: tuple[float, float]) -> Column:
    return when(col(TARGET) == 1, weights[1]).otherwise(weights[0])


def select_minority_samples(vectors: DataFrame, class_sizes: ClassSizes) -> DataFrame:
    """Select and checkpoint the ``id`` and ``features`` of the minority class."""
    minority_df = vectors.filter(col(TARGET) == class_sizes.rare_target)
    return materialize(minority_df.select(col(ID).alias("id"), "features"))


def generate_smote_samples(
    vectors: DataFrame,
    class_sizes: ClassSizes,
    k: int = SMOTE_NEIGHBOURS,
    seed: int = SEED,
) -> DataFrame:
    """Generate enough synthetic minority samples to balance the classes (SMOTE; Chawla et al., 2002).

    Each sample is a random interpolation between a real row and one of its ``k`` nearest neighbours.
    Base rows are selected round-robin, as are the neighbours of each base row.
    """
    n_minority, n_majority = sorted(class_sizes)
    k = max(1, min(k, n_minority - 1))
    minority_df = select_minority_samples(vectors, class_sizes)
    base_df = add_row_number(
        minority_df, [], [xxhash64(lit(seed), "id"), "id"], "turn", stage=False
    )
    # The last join fans out into many rows, so its partition count is based on the output size.
    num_partitions = max(
        vectors.sparkSession.sparkContext.defaultParallelism,
        n_majority // SYNTHETIC_ROWS_PER_TASK,
    )
    # Hint sort-merge joins: Spark estimates an array's size as one element and would broadcast all vectors.
    segments_df = (
        nearest_neighbours(minority_df, k, seed)
        .join(
            minority_df.selectExpr("id as neighbour_id", "features as far_end").hint(
                "merge"
            ),
            "neighbour_id",
        )
        .repartition(num_partitions, "id")
        .join(base_df.repartition(num_partitions, "id").hint("merge"), "id")
        .withColumn(
            "segment_no", expr(f"(rank_no + turn) % {k} * {n_minority} + turn - 1")
        )
    )
    # Explode each segment's sample indices in batches, so the arrays stay small even under extreme imbalance.
    last_index = n_majority - n_minority - 1
    step = max(1, n_minority * k)
    batch_starts_sql = (
        f"explode(sequence(segment_no, {last_index}L, {step * RUN_ROWS}L))"
    )
    sample_indices_sql = f"explode(sequence(run, least({last_index}L, run + {step * (RUN_ROWS - 1)}L), {step}L))"
    samples_df = (
        segments_df.filter(col("segment_no") <= last_index)
        .withColumn("run", expr(batch_starts_sql))
        .withColumn("row_no", expr(sample_indices_sql))
        .withColumn("gap", uniform(lit(seed), "row_no"))
    )
    return samples_df.selectExpr(
        "row_no + 1 as synthetic_no",
        f"{class_sizes.rare_target}L as {TARGET}",
        "id as base_id",
        "neighbour_id",
        "gap",
        "zip_with(features, far_end, (near, far) -> near + gap * (far - near)) as features",
    )
