"""Features found in place must equal those computed by joins, and so must the models trained on them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from polarity.operators.splitting import epoch_orders, shuffled_position
from polarity.operators.training import SoftmaxSettings


@pytest.fixture(scope="module")
def documents(spark):
    texts = ["good film good", "bad plot", "", "good plot twist", "film", "bad bad film", "plot good film", "dull"] * 4
    return spark.createDataFrame([(i, i % 3, i % 5 > 0, text.split()) for i, text in enumerate(texts)],
                                 "doc_id long, label int, train boolean, tokens array<string>").localCheckpoint()


@pytest.mark.parametrize("n_rows", [1, 7, 1003])
def test_orders_are_the_shuffled_positions(spark, n_rows):
    orders = epoch_orders(spark, n_rows, 42, 3)
    for epoch in range(3):
        position = shuffled_position(F.col("id"), n_rows, 42, F.lit(epoch + 1))
        expected = [r[0] for r in spark.range(n_rows).orderBy("id").select(position).collect()]
        assert orders(np.arange(n_rows), epoch).tolist() == expected
