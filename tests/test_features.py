"""Tests for profiles, contracts, splits and feature vectors that have no reference SQL query."""

import json
import math
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from riskframe.functions.features import DERIVED_FEATURE_NAMES, add_derived_features
from riskframe.models.stages import Preparer, fit_preprocessing_pipeline
from riskframe.plans.features import preparation, splits
from riskframe.plans.profiling import reports
from riskframe.runtime import materialize
from riskframe.sources.contract import FeatureGroups, read_contract
from riskframe.sources.outputs import Output
from riskframe.sqlfiles import load_sql
from tests.support import append_rows, assert_same_rows, connect_duckdb, load, request


def load_column_values(folder: str) -> dict[str, list]:
    sql = f"""SELECT column_name, list(x) FILTER (x IS NOT NULL), list(word) FILTER (word IS NOT NULL)
              FROM ({load_sql("usable_cells")}) GROUP BY ALL"""
    return {
        name: numbers or strings or []
        for name, numbers, strings in connect_duckdb(folder).execute(sql).fetchall()
    }


def test_approx_quantiles_are_within_rank_error_bound(spark, small):
    values = load_column_values(small)
    rows = reports.approx_numeric_quantiles(spark, small).collect()
    assert len(rows) == 6 * 104
    for name, per_mille, n, estimate in rows:
        column_values = np.array(values[name])
        assert n == len(column_values)
        assert estimate in column_values
        assert (column_values < estimate).sum() <= (per_mille + 1) / 1000 * n + 1
        assert (column_values <= estimate).sum() >= (per_mille - 1) / 1000 * n - 1


def test_approx_distinct_counts_are_within_tolerance(spark, rough):
    values = load_column_values(rough)
    rows = reports.approx_distinct_counts(spark, rough).collect()
    assert {row.column_name for row in rows} == set(values)
    for name, n_present, n_distinct in rows:
        assert n_present == len(values[name])
        assert n_distinct == pytest.approx(len(set(values[name])), rel=0.03)


def test_derived_features_handle_overflow_and_missing_columns(spark):
    df = spark.range(1).selectExpr(
        "1e308d as amt_credit",
        "1e-308d as amt_income_total",
        "365243 as days_employed",
        "'x' as amt_annuity",
    )
    derived = (
        add_derived_features(df)
        .select("days_employed", "flag_not_employed", *DERIVED_FEATURE_NAMES)
        .first()
        .asDict()
    )
    non_null = {name: value for name, value in derived.items() if value is not None}
    assert non_null == {"flag_not_employed": 1.0, "ext_source_count": 0.0}


def test_fitting_raises_on_missing_source_column(spark, tiny):
    df = reports.read_usable_applications(spark, tiny).drop("days_birth")
    with pytest.raises(ValueError, match="days_birth"):
        fit_preprocessing_pipeline(df, read_contract(spark, tiny))


def test_feature_groups_are_inferred_from_data(spark, rough):
    def infer_group(values: list) -> str:
        if any(isinstance(value, str) for value in values):
            return "categorical"
        return "binary" if values and set(values) <= {0, 1} else "numeric"

    raw_groups = {
        name: infer_group(values) for name, values in load_column_values(rough).items()
    }
    input_groups = {
        name: raw_groups[name] for name in read_contract(spark, rough).inputs.columns
    }
    contracts = {
        "raw": {
            name: raw_groups[name]
            for name in raw_groups.keys() - {"sk_id_curr", "target"}
        },
        "input": input_groups,
        "model": {
            **input_groups,
            **dict.fromkeys(DERIVED_FEATURE_NAMES, "numeric"),
            "flag_not_employed": "binary",
        },
    }
    group_order = ["numeric", "categorical", "binary"]
    expected = [
        (contract, *pair, slot_no)
        for contract, groups in contracts.items()
        for slot_no, pair in enumerate(
            sorted(groups.items(), key=lambda pair: (group_order.index(pair[1]), pair))
        )
    ]
    assert_same_rows(preparation.feature_groups(spark, rough), expected)


@pytest.mark.parametrize(
    ("query", "marked", "size"),
    [
        (splits.stratified_split, "test", lambda n: math.ceil(n / 5)),
        (splits.stratified_subsample, True, lambda n: n // 4),
        (splits.stratified_folds, 4, lambda n: n // 5),
    ],
)
def test_stratified_sample_sizes(spark, rough, query, marked, size):
    rows = sorted(query(spark, rough).collect())
    assert len(rows) == reports.class_balance(spark, rough).first().n_usable
    sampled = [row for row in rows if row[2] == marked]
    assert len(sampled) == size(len(rows))
    expected_defaults = len(sampled) * sum(row.target for row in rows) / len(rows)
    assert abs(sum(row.target for row in sampled) - expected_defaults) < 1
    assert (
        abs(np.corrcoef(range(len(rows)), [row[2] == marked for row in rows])[0, 1])
        < 0.12
    )
    assert rows != sorted(query(spark, rough, seed=1).collect())


def test_request_vector_matches_training_vector(spark, tiny, tmp_path):
    vectors = dict(
        preparation.prepared_training_vectors(spark, tiny).drop("target").collect()
    )
    application = next(
        row
        for row in load(tiny, "applications").to_pylist()
        if row["sk_id_curr"] in vectors
    )
    fields = {
        name.upper(): application[name]
        for name in read_contract(spark, tiny).inputs.columns
    }
    fields = {name: value for name, value in fields.items() if value == value}
    bodies = [fields, {**fields, "CODE_GENDER": "unheard of"}, {}, {"TARGET": 1}]
    append_rows(
        tmp_path,
        "score_requests",
        [request(index, json.dumps(body)) for index, body in enumerate(bodies)],
    )
    for name in ("applications", "column_specs"):
        append_rows(tmp_path, name, load(tiny, name))
    matching, unseen, empty = sorted(
        preparation.prepared_request_vectors(spark, str(tmp_path)).collect()
    )
    assert matching.features == pytest.approx(
        vectors[application["sk_id_curr"]], abs=1e-12
    )
    assert (matching.n_unseen, unseen.n_unseen, empty.n_unseen) == (0, 1, 0)
    assert Counter(np.subtract(matching.features, unseen.features)) == {
        0: len(matching.features) - 1,
        1: 1,
    }
    assert len(empty.features) == len(matching.features)
    assert np.isfinite(empty.features).all()


def test_oversampling_interpolates_between_exact_nearest_neighbours(spark, tiny):
    prepared = preparation.prepared_training_vectors(spark, tiny).collect()
    minority = {
        row.sk_id_curr: np.array(row.features) for row in prepared if row.target == 1
    }
    expected = []
    for base_id, vector in minority.items():
        distances = sorted(
            (math.dist(vector, minority[other_id]), other_id)
            for other_id in minority
            if other_id != base_id
        )
        expected += [
            (base_id, rank, other_id, distance)
            for rank, (distance, other_id) in enumerate(distances[:5], 1)
        ]
    assert_same_rows(preparation.minority_neighbours(spark, tiny), expected)

    synthetic = sorted(preparation.minority_oversample(spark, tiny).collect())
    assert [row.synthetic_no for row in synthetic] == list(
        range(1, len(prepared) - 2 * len(minority) + 1)
    )
    assert {(row.base_id, row.neighbour_id) for row in synthetic} == {
        (row[0], row[2]) for row in expected
    }
    assert np.ptp(list(Counter(row.base_id for row in synthetic).values())) <= 1
    assert np.mean([row.gap for row in synthetic]) == pytest.approx(0.5, abs=0.06)
    for row in synthetic:
        base = minority[row.base_id]
        neighbour = minority[row.neighbour_id]
        np.testing.assert_allclose(
            row.features, base + row.gap * (neighbour - base), atol=1e-9
        )


def test_sparse_vectors_match_dense_vectors(spark, rough):
    df = reports.read_usable_applications(spark, rough)
    deriver, preparer = fit_preprocessing_pipeline(
        df.filter("sk_id_curr % 2 = 0"), read_contract(spark, rough)
    ).stages
    vector_pairs = (
        preparer.transform(deriver.transform(df))
        .select("features", preparer.vector())
        .collect()
    )
    assert all(sparse.toArray().tolist() == dense for sparse, dense in vector_pairs)


def test_high_cardinality_encoding_stays_sparse(spark):
    df = spark.range(60_001).selectExpr("printf('c%05d', id) as kind")
    preparer = Preparer(FeatureGroups(categorical=("kind",))).fit(
        df.filter("kind < 'c60000'")
    )
    known, unseen = (
        preparer.transform(df.filter("kind >= 'c59999'")).orderBy("kind").collect()
    )
    assert (known.features.size, known.features.indices.tolist()) == (60_000, [59_999])
    assert unseen.features.numNonzeros() == 0
