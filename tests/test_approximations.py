"""Tests that approximate queries stay within their documented error bounds."""

import re
from collections import defaultdict

import numpy as np

from tests.support import brute_force as plain
from tests.support.compare import records, rows
from tilevitals.queries import runs, survey


def get_key_scopes(key: str | None) -> list[str]:
    return ["all", *re.findall("^[A-Za-z]{2}", key or "")]


def test_approx_quintile_edges_rank_error_is_within_half_a_percent(spark, data_dir):
    values = defaultdict(list)
    for row in records(data_dir, "survey_clusters"):
        for outcome in ("mean_bmi", "under5_mortality_rate"):
            for scope in (
                get_key_scopes(row["dhsid"]) if plain.is_finite(row[outcome]) else []
            ):
                values[scope, outcome].append(row[outcome])
    actual = rows(survey.approx_quintile_edges(spark, data_dir))
    assert sorted(row[:3] for row in actual) == [
        (*group, k) for group in sorted(values) for k in (1, 2, 3, 4)
    ]
    for scope, outcome, k, n, edge in actual:
        group = np.array(values[scope, outcome])
        assert n == len(group) and group.min() <= edge <= group.max()
        assert (group < edge).sum() <= (k / 5 + 0.005) * n + 1 and (
            group <= edge
        ).sum() >= (k / 5 - 0.005) * n - 1


def test_approx_cohort_quintiles_rank_error_is_within_a_tenth_of_a_percent(
    spark, data_dir
):
    actual = rows(survey.approx_cohort_quintiles(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(
        row["row_id"] for row in plain.cohort(data_dir)
    )
    values, quintiles = np.array(sorted(row[2:] for row in actual)).T
    ranks = np.searchsorted(values, values)
    n = len(values)
    assert np.all(np.diff(quintiles) >= 0) and np.all(quintiles == quintiles[ranks])
    for k in (1, 2, 3, 4):
        assert np.all(quintiles[ranks > (k / 5 + 0.001) * n + 1] >= k)
        assert np.all(quintiles[ranks < (k / 5 - 0.001) * n - 1] < k)


def test_approx_distinct_cluster_counts_are_within_five_percent(spark, data_dir):
    clusters = defaultdict(set)
    for row in records(data_dir, "run_predictions"):
        for scope in (
            get_key_scopes(row["dhsid"])
            if len(get_key_scopes(row["dhsid"])) == 2
            else []
        ):
            clusters[row["run"].split("-")[0], scope].add(row["dhsid"])
    actual = {
        (model, scope): n
        for model, scope, n in rows(runs.approx_scored_clusters(spark, data_dir))
    }
    assert actual.keys() == clusters.keys()
    assert all(
        abs(actual[group] - len(keys)) <= max(2, 0.05 * len(keys))
        for group, keys in clusters.items()
    )
