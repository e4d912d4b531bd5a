"""Cross-validated scores of the tabular models over grids of settings, fitted with MLlib.

Rows come with a ``fold`` column; each fold is held out once.  Fits of small
tables wait for their tasks most of the time, so several run at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsignal.ml.tabular import BoostSettings, ForestSettings, booster, forest


def forest_scores(rows: DataFrame, settings: Sequence[ForestSettings], folds: int, parallelism: int = 8) -> list[float]:
    """Mean weighted F1 on the held-out folds, for each of ``settings``."""
    model = forest()
    grid = [{model.numTrees: s.num_trees, model.maxDepth: s.max_depth, model.minInstancesPerNode: s.min_instances} for s in settings]
    f1 = MulticlassClassificationEvaluator(labelCol="label_code", metricName="f1")
    search = CrossValidator(estimator=model, estimatorParamMaps=grid, evaluator=f1, numFolds=folds, foldCol="fold", parallelism=parallelism)
    return search.fit(rows).avgMetrics


def booster_errors(rows: DataFrame, settings: Sequence[BoostSettings], folds: int, parallelism: int = 8) -> list[float]:
    """Mean squared error on the held-out folds, for each of ``settings``.

    The first trees of a booster are a shorter booster, so settings that differ
    in ``num_trees`` alone share one fit for each fold.
    """
    longest: dict[tuple, int] = {}
    for s in settings:
        longest[s.max_depth, s.step_size] = max(s.num_trees, longest.get((s.max_depth, s.step_size), 0))

    def errors_by_length(run: tuple) -> list[float]:
        (depth, step), fold = run
        model = booster(BoostSettings(longest[depth, step], depth, step)).fit(rows.where(F.col("fold") != fold))
        return model.evaluateEachIteration(rows.where(F.col("fold") == fold), "squared")

    runs = [(shape, k) for shape in longest for k in range(folds)]
    with ThreadPool(parallelism) as pool:
        found = dict(zip(runs, pool.map(inheritable_thread_target(rows.sparkSession)(errors_by_length), runs, chunksize=1), strict=True))
    return [sum(found[(s.max_depth, s.step_size), k][s.num_trees - 1] for k in range(folds)) / folds for s in settings]
