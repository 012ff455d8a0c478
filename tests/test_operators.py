"""Tests for the generic operators against brute-force references on skewed input."""

import math
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, desc, lit

from riskframe.operators import balancing, expiry, ordered, profile, ranking, sampling
from riskframe.operators.asof import asof_join
from riskframe.operators.binned_ranking import approximate_metrics
from riskframe.operators.lookup import LookupTable
from riskframe.operators.multiclass import classification_report
from riskframe.operators.preparation import fit_scaling_params
from riskframe.operators.quantiles import (
    cumulative_distribution,
    quantile,
    quantile_bins,
)
from riskframe.runtime import create_literal_table, materialize
from tests.support import assert_same_rows


@pytest.fixture
def skewed(spark):
    rng = random.Random(1)
    groups = ["hot", "hot", None, *(f"g{i}" for i in range(3))]
    values = [None, math.inf, -0.0, 0.0, *(rng.gauss(0, 1) for _ in range(50))]
    rows = [
        (row_id, rng.choice(groups), rng.choice(values), rng.randint(0, 9))
        for row_id in range(900)
    ]
    rows += [(row_id, f"single{row_id}", 1.0, 1) for row_id in range(900, 950)]
    return create_literal_table(
        spark, rows, "id long, g string, x double, n long"
    ).repartition(5)


def test_sliced_scans_match_window_functions(skewed, at_scale):
    window = Window.partitionBy("g").orderBy("x", "id")
    sums_df = skewed.select(
        "*", F.sum("n").over(window), F.sum("n").over(Window.partitionBy("g"))
    )
    assert_same_rows(
        ordered.add_running_sums(skewed, ["g"], ["x", "id"], ["n"]), sums_df.collect()
    )
    max_df = skewed.select(
        "*", F.max("id").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    assert_same_rows(
        ordered.add_preceding_max(skewed, ["g"], ["x", "id"], "id", "peak"),
        max_df.collect(),
    )


def test_large_group_is_split_into_many_slices(spark):
    slices = ordered._SlicedFrame(spark.range(1_000_000), [], ["id"], stage=False)
    sizes = [row["count"] for row in slices.rows.groupBy("_slice").count().collect()]
    assert len(sizes) > 30
    assert max(sizes) < 150_000


def test_row_numbers_are_exact_with_max_slice_boundaries(spark, monkeypatch):
    monkeypatch.setattr(ordered, "SLICE_ROWS", 2)
    monkeypatch.setattr(ordered, "CUTS_PER_TASK", ordered.MAX_CUTS)
    ranked_df = ordered.add_row_number(
        spark.range(1, 150_001), [], ["id"], "place", stage=False
    )
    assert ranked_df.filter("id = place").count() == 150_000


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join(spark, at_scale, forward):
    rng = random.Random(2)
    left, right = (
        [(rng.choice("aaabc"), rng.randint(0, 60), row_id) for row_id in row_ids]
        for row_ids in (range(300), range(300, 380))
    )
    dfs = [
        create_literal_table(spark, rows, "k string, at long, id long")
        for rows in (left, right)
    ]
    joined_df = asof_join(*dfs, ["k"], col("at"), col("id"), forward)
    sign = -1 if forward else 1
    expected = []
    for join_key, left_ts, left_id in left:
        candidates = [
            (sign * ts, sign * right_id)
            for k, ts, right_id in right
            if k == join_key and sign * ts <= sign * left_ts
        ]
        expected.append((left_id, sign * max(candidates)[1] if candidates else None))
    assert_same_rows(joined_df.select("id", "match.id"), expected)


def test_large_lookup_is_salted_not_broadcast(skewed, at_scale):
    counts_df = skewed.filter("g != 'g1'").groupBy("g").count()
    lookup = LookupTable(counts_df, ["g"])
    assert not lookup.is_small
    assert_same_rows(
        lookup.join(skewed, ["id"], "left"),
        skewed.join(counts_df, "g", "left").collect(),
    )


def test_quantile_interpolation_matches_numpy(skewed, at_scale):
    values_df = skewed.filter("abs(x) < 100").selectExpr("g", "x as value")
    levels = [Fraction(0), Fraction(1, 3), Fraction(999, 1000), Fraction(1)]
    result_df = (
        cumulative_distribution(values_df, ["g"])
        .groupBy("g")
        .agg(array(*map(quantile, levels)))
    )
    group_values = values_df.groupBy("g").agg(collect_list("value")).collect()
    assert_same_rows(
        result_df,
        [
            (g, np.quantile(xs, list(map(float, levels))).tolist())
            for g, xs in group_values
        ],
    )


def test_quantile_bins_handle_small_groups_and_ties(spark, at_scale):
    rng, rows, expected = random.Random(6), [], []
    for group in range(120):
        values = sorted(
            float(rng.randint(0, 1 + group % 12) ** 2) for _ in range(1 + group // 4)
        )
        rows += [(group, value, 1) for value in values]
        positions = [divmod(decile * (len(values) - 1), 10) for decile in range(11)]
        padded = [*values, values[-1]]
        edges = sorted(
            {
                padded[i] + (padded[i + 1] - padded[i]) * remainder / 10
                for i, remainder in positions
            }
        )
        for bin_no, (low, high) in enumerate(pairwise(edges), 1):
            bin_values = [
                value
                for value in values
                if value <= high and (value > low or bin_no == 1)
            ]
            if bin_values:
                expected.append(
                    (
                        group,
                        bin_no,
                        low,
                        high,
                        len(bin_values),
                        sum(bin_values) / len(bin_values),
                        1.0,
                    )
                )
    df = create_literal_table(spark, rows, "g int, value double, target int")
    assert_same_rows(quantile_bins(df, ["g"]), expected)


def test_medians_are_exact_when_partition_distributions_differ(spark):
    df = spark.range(0, 1000, 1, 7).selectExpr(
        "if(id % 10 = 0, null, pow(id, 2)) as x", "5d as flat"
    )
    imputed = np.array(
        [math.nan if row_id % 10 == 0 else row_id**2 for row_id in range(1000)]
    )
    median = float(np.nanmedian(imputed))
    imputed[np.isnan(imputed)] = median
    assert_same_rows(
        fit_scaling_params(
            df.selectExpr("*", "double(null) as void"),
            ["x", "flat", "void"],
            ["x", "flat"],
        ),
        [
            ("x", 100, median, float(imputed.mean()), float(imputed.std())),
            ("missing_x", 0, None, 0.1, 0.3),
            ("flat", 0, 5.0, 5.0, 1.0),
        ],
    )


@pytest.mark.parametrize("stray", [-1e9, 1e9])
def test_medians_include_rows_from_small_partitions(spark, stray):
    df = spark.range(0, 5000, 1, 1).selectExpr("double(id) as x")
    df = df.union(spark.range(0, 12, 1, 2).select(lit(stray)))
    assert fit_scaling_params(df, ["x"])[0].fill == np.median(
        [*range(5000), *[stray] * 12]
    )


def test_observed_groups_are_inferred_from_values(spark):
    df = spark.range(4).selectExpr(
        "id as target",
        "id % 2 as flag",
        "5 as five",
        "double(null) as void",
        "id > 1 as yes",
        "'Y' as car",
    )
    assert profile.observed_groups(df).to_dict() == {
        "numeric": ["five", "void"],
        "categorical": ["car"],
        "binary": ["flag", "yes"],
    }


@pytest.mark.parametrize("size", [1, 7, 1003])
def test_splits_have_exact_sizes_and_ignore_partitioning(spark, at_scale, size):
    df = spark.range(size).selectExpr("id", "int(sqrt(id % 50)) as label")

    def assign_splits_and_folds(input_df):
        ordered_df = sampling.add_stratified_order(input_df, "id", "label").withColumn(
            "fold", sampling.fold_index(5)
        )
        return sorted(sampling.assign_train_val_test_split(ordered_df).collect())

    result = assign_splits_and_folds(df)
    assert result == assign_splits_and_folds(df.orderBy(desc("id")).repartition(3))
    n_holdout = math.ceil(3 * size / 10)
    split_sizes = Counter(row.split for row in result)
    assert split_sizes == Counter(
        train=size - n_holdout, test=math.ceil(n_holdout / 2), val=n_holdout // 2
    )
    for label, class_size in Counter(row.label for row in result).items():
        class_rows = [row for row in result if row.label == label]
        for split, split_size in split_sizes.items():
            assert (
                abs(
                    sum(row.split == split for row in class_rows)
                    - split_size * class_size / size
                )
                < 2
            )
        assert (
            np.ptp([sum(row.fold == fold for row in class_rows) for fold in range(5)])
            <= 1
        )


def test_sampling_does_not_overflow_on_trillions_of_rows(spark):
    tail_df = spark.range(10**13 - 100, 10**13).selectExpr(
        "id as place", f"{10**13} as line_length"
    )
    assert sampling.draw(tail_df, 0.25, "picked").filter("picked").count() == 25
    assert sampling.draw(tail_df, 3, "picked").filter("picked").count() == 100


def test_metrics_match_hand_computed_values(spark):
    pairs = [(1, 0.9), (0, 0.6), (1, 0.6), (0, 0.5), (0, 0.3), (1, 0.2), (0, 0.1)]
    predictions_df = create_literal_table(
        spark, pairs, "target long, probability double"
    )
    metrics = ranking.evaluate(predictions_df).first()
    assert (metrics.tp, metrics.fp, metrics.fn, metrics.tn, metrics.expected_cost) == (
        2,
        2,
        1,
        2,
        12,
    )
    assert metrics.roc_auc == pytest.approx(8.5 / 12)
    assert metrics.pr_auc == pytest.approx((1 + 2 / 3 + 3 / 6) / 3)
    assert ranking.choose_threshold(predictions_df) == 0.2
    assert ranking.choose_threshold(predictions_df, miss_cost=1) == 0.9
    single_class = ranking.evaluate(predictions_df.filter("target = 0")).first()
    assert (single_class.roc_auc, single_class.pr_auc, single_class.recall_score) == (
        None,
        None,
        0,
    )


def test_binned_metrics_are_within_error_bounds_on_clustered_scores(spark):
    scores_df = spark.range(30_000).selectExpr(
        "id % 3 as g", "pmod(hash(id), 100000) / 100000 as u", "id"
    )
    predictions_df = scores_df.selectExpr(
        "g",
        "bigint(g < 2 and pmod(hash(id, 1), 1000) < 300 * u * u) as target",
        "if(g = 1, 0.5 + u * 1e-9, u) as probability",
    )
    curve_df = ranking.build_score_curve(predictions_df, ["g"])
    exact_df = curve_df.groupBy("g").agg(
        ranking.roc_auc(), ranking.average_precision(), ranking.min_cost_point()
    )
    estimates = sorted(approximate_metrics(predictions_df, ["g"]).collect())
    for estimate, (g, roc_auc, pr_auc, optimum) in zip(
        estimates, sorted(exact_df.collect()), strict=True
    ):
        assert estimate.n == 10_000
        assert estimate.roc_auc == pytest.approx(roc_auc, abs=0.002)
        assert estimate.pr_auc == pytest.approx(pr_auc, abs=0.01)
        (cost,) = (
            curve_df.filter(col("g") == g)
            .agg(ranking.cost_at_threshold(estimate.threshold))
            .first()
        )
        assert cost <= 1.01 * optimum.expected_cost + 10


def test_expiry_matches_sequential_ttl_cache(spark, at_scale):
    rng = random.Random(3)
    cache_keys = ["busy"] * 12 + ["second"] * 3 + [f"calm{i}" for i in range(20)]
    requests = [
        (rng.choice(cache_keys), rng.randint(-100, 200) * 10**6, i, i % 3)
        for i in range(500)
    ]
    cache, expected = {}, []
    for cache_key, timestamp, capture_id, _ in sorted(requests):
        if cache_key not in cache or timestamp - cache[cache_key][0] >= 10 * 10**6:
            cache[cache_key] = (timestamp, capture_id)
        expected.append((capture_id, cache[cache_key][1]))
    df = create_literal_table(
        spark, requests, "cache_key string, at long, capture_id long, item_no int"
    )
    assert_same_rows(
        expiry.add_cache_entry(df, 10).select("capture_id", "opener.capture_id"),
        expected,
    )


@pytest.fixture
def checkpointed(spark, monkeypatch) -> list:
    """Record every DataFrame that is checkpointed during the test."""
    df_class, dfs = type(spark.range(1)), []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: dfs.append(df) or original_checkpoint(df)
    )
    return dfs


def find_vector_broadcasts(dfs: list, capsys) -> list[str]:
    """Return the broadcast exchanges in the DataFrames' physical plans that include a vector column."""
    for df in dfs:
        df.explain("formatted")
    return re.findall(
        r"BroadcastExchange\nInput.*(?:features|far_end)", capsys.readouterr().out
    )


@pytest.mark.parametrize(
    ("rare", "common"), [(3, 200), (40, 50), (20, 20), (1, 9), (0, 9)]
)
def test_smote_generates_each_sample_once_without_broadcasting_vectors(
    spark, capsys, monkeypatch, rare, common
):
    monkeypatch.setattr(balancing, "RUN_ROWS", 4)
    vectors_df = spark.range(rare + common).selectExpr(
        "id as sk_id_curr",
        f"bigint(id < {rare}) as target",
        "array_repeat(sin(id), 200) as features",
    )
    synthetic_df = balancing.generate_smote_samples(
        vectors_df, balancing.ClassSizes(common, rare)
    )
    expected_count = common - rare if rare > 1 else 0
    assert sorted(row.synthetic_no for row in synthetic_df.collect()) == list(
        range(1, expected_count + 1)
    )
    assert find_vector_broadcasts([synthetic_df], capsys) == []


def test_classification_report(spark):
    pairs = [("a", "a"), ("a", "b"), ("b", "b"), ("c", "b")]
    report_df = classification_report(
        create_literal_table(spark, pairs, "label string, predicted_label string")
    )
    assert_same_rows(
        report_df,
        [("a", 2, 1.0, 0.5, 2 / 3), ("b", 1, 1 / 3, 1.0, 0.5), ("c", 1, 0.0, 0.0, 0.0)],
    )
