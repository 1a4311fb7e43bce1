from dataclasses import replace

import numpy as np
import pytest

from foldcast.models import learner, passes
from foldcast.models.boosting import BoostedTrees
from foldcast.operators.frames import with_expr_columns
from tests.matrices import collect_predictions, build_two_fold_matrix

QUICK_TREES = BoostedTrees(
    trees=12,
    max_depth=3,
    learning_rate=0.2,
    row_share=0.7,
    feature_share=0.7,
    min_leaf_rows=10,
)


@pytest.fixture(scope="module")
def matrix(spark, learnable_dir):
    return build_two_fold_matrix(spark, learnable_dir)


def test_trees_are_independent_of_validation_targets_and_input_partitioning(matrix):
    settings, matrix = replace(QUICK_TREES, trees=5), replace(matrix, folds=[2])
    perturbed = replace(
        matrix,
        rows=with_expr_columns(
            matrix.rows, {"y1": "IF(split_role = 'val', -y1, y1)"}
        ).repartition(5),
    )
    expected, actual = (
        collect_predictions(settings, settings.fit(data), matrix, 2, "val")
        for data in (matrix, perturbed)
    )
    np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_tree_aggregation_sums_by_key_across_many_partitions(spark):
    shards = spark.sparkContext.parallelize(range(100), 40)
    learner.ship_package(spark)
    sums = passes.add_up(
        shards,
        lambda numbers: ((number % 2, np.array([1, number])) for number in numbers),
    )
    assert {key: total.tolist() for key, total in sums.items()} == {
        0: [50, 2_450],
        1: [50, 2_500],
    }
