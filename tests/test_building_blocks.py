"""Tests for shared utilities: connected components, row numbering, linear models, lineage and concurrency."""

import math
import random
from collections import defaultdict
from types import SimpleNamespace
from statistics import NormalDist

import numpy as np
import pytest

from climaloom.functions.gamma import gamma_cdf, fit_shape, normal_quantile
from climaloom.plans.components import find_connected_components
from climaloom.plans.concurrency import run_concurrently
from climaloom.plans.lineage import create_scratch_folder
from climaloom.plans.linear import fit_linear, compute_gram_matrix, fit_logistic_weights
from climaloom.plans.ordering import with_row_number
from tests.builders import rows


@pytest.fixture
def many_tasks(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("edges_per_task", [1, 500, 1_000_000])
def test_connected_components_of_path_star_and_isolated_nodes(spark, edges_per_task):
    node_ids = random.Random(5).sample(range(10**6), 3020)
    path_nodes = node_ids[:2000]
    star_nodes = node_ids[2000:3000]
    isolated_nodes = node_ids[3000:]
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((star_nodes[0], node) for node in star_nodes),
        *zip(isolated_nodes, isolated_nodes),
    ]
    edges_df = spark.createDataFrame(edges, "node bigint, other bigint")
    components = defaultdict(list)
    for node, component in rows(find_connected_components(edges_df, edges_per_task)):
        components[component].append(node)
    assert sorted(components.values()) == sorted(
        [sorted(path_nodes), sorted(star_nodes), *([node] for node in isolated_nodes)]
    )


@pytest.mark.usefixtures("many_tasks")
def test_row_number_matches_window_function_for_group_spanning_partitions(spark):
    df = spark.range(5000).selectExpr(
        "IF(id % 2 = 0, 50, id % 101) AS key", "xxhash64(id) AS lot"
    )
    expected_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY lot)"
    )
    assert rows(with_row_number(df, ["key"], ["lot"], "number")) == rows(expected_df)


def test_gram_matrix_of_sparse_rows(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(2500, 6)) * (rng.random((2500, 6)) < 0.4)
    labels = np.array([-3, 0, 4, 5, 70, 71])
    sparse_rows = [
        ([(int(label), float(x)) for label, x in zip(labels, row) if x],)
        for row in matrix
    ]
    sparse_df = spark.createDataFrame(
        sparse_rows, "entries array<struct<label: int, value: double>>"
    ).coalesce(2)
    np.testing.assert_allclose(
        compute_gram_matrix(sparse_df, labels), matrix.T @ matrix
    )


def test_linear_fit_recovers_exact_weights(spark):
    train_df = spark.range(100).selectExpr(
        "1D AS one", "sin(id) AS x", "3 - 2 * sin(id) AS y"
    )
    max_error_df = train_df.withColumn(
        "fit", fit_linear(train_df, ["one", "x"], "y", 0)
    ).selectExpr("max(abs(fit - y))")
    assert max_error_df.first()[0] < 1e-9


def test_logistic_fit_recovers_log_odds_per_group():
    features = np.array([[1, 0], [1, 0], [1, 1], [1, 1]])
    labels = np.array([0, 1, 0, 1])
    weights = fit_logistic_weights(
        features, labels, np.array([10**12, 10**7, 10**7, 9 * 10**7])
    )
    assert np.cumsum(weights) == pytest.approx(np.log([1e-5, 9]), abs=1e-4)


@pytest.mark.parametrize("shape", [1, 3, 40, 20_000])
def test_gamma_cdf_matches_poisson_sum(shape):
    points = np.maximum(
        shape + math.sqrt(shape) * np.array([-3, -0.9, 0, 1, 3, 50]), 1e-9
    )
    expected = [
        1
        - sum(math.exp(k * math.log(x) - x - math.lgamma(k + 1)) for k in range(shape))
        for x in points
    ]
    assert gamma_cdf(np.full(len(points), float(shape)), points) == pytest.approx(
        expected, abs=1e-6
    )


def test_gamma_fit_inverts_the_likelihood_equation():
    shapes = [1, 2, 10, 1000]
    digammas = [
        sum(1 / k for k in range(1, shape)) - np.euler_gamma for shape in shapes
    ]
    assert fit_shape(np.log(shapes) - digammas) == pytest.approx(shapes, rel=1e-8)


def test_scratch_folders_are_created_under_checkpoint_dir(spark):
    first = create_scratch_folder(spark)
    second = create_scratch_folder(spark)
    assert first != second
    assert spark.conf.get("spark.checkpoint.dir", "climaloom-") in first


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(2).count) == [3, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_normal_quantiles_match_the_standard_library():
    probabilities = np.array([1e-6, 1e-3, 0.2, 0.5, 0.5001, 0.9, 0.999])
    assert normal_quantile(probabilities) == pytest.approx(
        list(map(NormalDist().inv_cdf, probabilities)), abs=1e-8
    )
