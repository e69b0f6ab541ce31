import numpy as np
import pytest

from ladinglab.llm.training import minimize, sample_labels, join_texts
from tests.llm.corpus import documents, labels, ordered


def test_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    docs_df = documents(
        spark, [(n, f"text {n}") for n in range(1000)] + [(0, "text 0")] * 50
    )
    labels_df = labels(
        spark, [(n, int(n < 7)) for n in range(1200)] + [(8, None), (None, 1)]
    )
    sample_df = sample_labels(docs_df, labels_df, rows_per_label=60)
    assert dict(join_texts(sample_df, docs_df).groupBy("label").count().collect()) == {
        0: 60,
        1: 7,
    }
    resampled_df = sample_labels(
        docs_df.repartition(5), labels_df.repartition(7), rows_per_label=60
    )
    assert ordered(resampled_df.collect()) == ordered(sample_df.collect())


def test_minimize_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        gradient = np.array([2 * (x - 1) - 400 * x * (y - x * x), 200 * (y - x * x)])
        return (1 - x) ** 2 + 100 * (y - x * x) ** 2, gradient

    assert minimize(rosenbrock, np.array([-1.2, 1.0])) == pytest.approx(
        [1, 1], abs=1e-3
    )
