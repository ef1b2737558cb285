"""A trained regression tree as a Spark expression."""

from __future__ import annotations

from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F


def tree_expression(model: DecisionTreeRegressionModel, inputs: list[Column]) -> Column:
    """The model's prediction for numeric ``inputs``, in the order it was trained on.

    A model can only transform a frame, while this can stand inside a fold
    over the steps of a forecast.  Its size is that of the tree.
    """
    def value(node) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(float(node.prediction()))
        split = node.split()
        return F.when(inputs[split.featureIndex()] <= float(split.threshold()), value(node.leftChild())).otherwise(value(node.rightChild()))

    return value(model._java_obj.rootNode())
