"""Tests for audits against recorded baselines. The pages are synthetic, and some are deliberately corrupt."""

import hashlib

import numpy as np
from riskframe.plans.evaluation.audits import split_baseline_check
from riskframe.plans.features.splits import stratified_split
from tests.support import append_rows, load


def test_changed_split_fails_until_baseline_is_replaced(spark, tiny, tmp_path, output):
    test_ids = sorted(
        row.sk_id_curr
        for row in stratified_split(spark, tiny).filter("split = 'test'").collect()
    )
    delivered, rerun = sorted(
        split_baseline_check(spark, tiny, baseline=output).collect()
    )
    assert (
        rerun.test_checksum
        == hashlib.sha256(",".join(map(str, test_ids)).encode()).hexdigest()
    )
    assert (rerun.passed, delivered.passed, delivered.recorded_n_test) == (
        True,
        False,
        len(test_ids),
    )
    assert delivered.n_train > rerun.n_train

    table = load(tiny, "applications")
    append_rows(
        tmp_path,
        "applications",
        table.set_column(0, "sk_id_curr", [np.arange(len(table))]),
    )
    for replace in (False, True):
        options = {"baseline": output, "replace": replace, "deliveries": False}
        (result,) = split_baseline_check(spark, str(tmp_path), **options).collect()
        assert (result.size_matches, result.checksum_matches, result.passed) == (
            True,
            replace,
            replace,
        )
