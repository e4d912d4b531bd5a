"""Classifier and regressor metrics over (true, predicted) pairs.

Every metric is derived from the confusion counts, a table of at most
(model x label x label) rows, so the data is aggregated once (with partial
aggregation) and the rest is arithmetic on that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsignal.functions.sentiment import LABELS


def confusion_counts(pairs: DataFrame, group: str = "model_version") -> DataFrame:
    """(group, true_label, predicted_label, pair_count) for observed cells."""
    return pairs.groupBy(group, "true_label", "predicted_label").agg(F.count(F.lit(1)).alias("pair_count"))


def confusion_grid(pairs: DataFrame, group: str = "model_version", labels=LABELS) -> DataFrame:
    """Full label x label grid per group, empty cells as 0."""
    counts = confusion_counts(pairs, group)
    lab = pairs.sparkSession.createDataFrame([(l,) for l in labels], "l string")
    grid = (
        counts.select(group).distinct()
        .crossJoin(F.broadcast(lab.withColumnRenamed("l", "true_label")))
        .crossJoin(F.broadcast(lab.withColumnRenamed("l", "predicted_label")))
    )
    return grid.join(counts, [group, "true_label", "predicted_label"], "left").select(
        group, "true_label", "predicted_label", F.coalesce("pair_count", F.lit(0)).cast("long").alias("pair_count")
    )


def per_label_scores(counts: DataFrame, group: str = "model_version") -> DataFrame:
    """Per (group, label) over labels seen as true or predicted: precision, recall, f1, support."""
    tp = counts.where(F.col("true_label") == F.col("predicted_label")).select(
        group, F.col("true_label").alias("label"), F.col("pair_count").alias("tp")
    )
    sup = counts.groupBy(group, F.col("true_label").alias("label")).agg(F.sum("pair_count").alias("support"))
    pred = counts.groupBy(group, F.col("predicted_label").alias("label")).agg(F.sum("pair_count").alias("predicted"))
    labels = sup.select(group, "label").unionByName(pred.select(group, "label")).distinct()
    df = labels.join(tp, [group, "label"], "left").join(sup, [group, "label"], "left").join(pred, [group, "label"], "left")
    tpc = F.coalesce("tp", F.lit(0)).cast("double")
    p = F.coalesce(F.try_divide(tpc, F.col("predicted").cast("double")), F.lit(0.0))
    r = F.coalesce(F.try_divide(tpc, F.col("support").cast("double")), F.lit(0.0))
    out = df.select(
        group, "label", p.alias("precision"), r.alias("recall"),
        F.coalesce("support", F.lit(0)).cast("long").alias("support"), tpc.alias("tp"),
    )
    f1 = F.coalesce(
        F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0)
    )
    return out.withColumn("f1", f1)


def classification_metrics(pairs: DataFrame, group: str = "model_version", binary_rule: bool = True) -> DataFrame:
    """n, accuracy and support-weighted precision/recall/F1 per group.

    With ``binary_rule`` and exactly two labels present, the three are those
    of the positive label: POSITIVE, or lacking it the alphabetically last.
    """
    counts = confusion_counts(pairs, group)
    per = per_label_scores(counts, group)
    tot = per.groupBy(group).agg(
        F.sum("support").alias("n"),
        F.sum("tp").alias("_tp"),
        F.count(F.lit(1)).alias("_labels"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("_pw"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("_rw"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("_fw"),
        F.max_by(F.struct("precision", "recall", "f1"),
                 F.struct((F.col("label") == "POSITIVE").alias("_isp"), F.col("label"))).alias("_pos"),
    )
    binary = (F.col("_labels") == 2) & F.lit(binary_rule)
    return tot.select(
        group,
        F.col("n").cast("long").alias("n"),
        (F.col("_tp") / F.col("n")).alias("accuracy"),
        F.when(binary, F.col("_pos.precision")).otherwise(F.col("_pw")).alias("precision_weighted"),
        F.when(binary, F.col("_pos.recall")).otherwise(F.col("_rw")).alias("recall_weighted"),
        F.when(binary, F.col("_pos.f1")).otherwise(F.col("_fw")).alias("f1_weighted"),
    )


def classification_report(pairs: DataFrame, group: str = "model_version") -> DataFrame:
    """Per-label rows plus 'macro avg' and 'weighted avg' rows per group."""
    per = per_label_scores(confusion_counts(pairs, group), group)
    labels = per.select(group, "label", "precision", "recall", "f1", "support")
    agg = per.groupBy(group).agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum("support").alias("n"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"),
    )
    macro = agg.select(group, F.lit("macro avg").alias("label"), F.col("mp").alias("precision"),
                       F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("n").cast("long").alias("support"))
    weighted = agg.select(group, F.lit("weighted avg").alias("label"), F.col("wp").alias("precision"),
                          F.col("wr").alias("recall"), F.col("wf").alias("f1"), F.col("n").cast("long").alias("support"))
    return labels.unionByName(macro).unionByName(weighted)


def regression_metrics(rows: DataFrame, group: str = "model_version", y: str = "y", f: str = "f") -> DataFrame:
    """n, MSE, RMSE, MAE and R^2 (null when the target has no spread) per group."""
    err = F.col(y) - F.col(f)
    agg = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("_sst"),
    )
    return agg.select(
        group, F.col("n").cast("long"), "mse", F.sqrt("mse").alias("rmse"), "mae",
        F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"),
    )


def cross_entropy(rows: DataFrame, group: str = "model_version", probs: str = "probabilities",
                  code: str = "true_code", eps: float = 1e-7) -> DataFrame:
    """Mean -ln(p_true) (p clamped to [eps, 1 - eps]) and arg-max accuracy per group."""
    p = F.element_at(probs, F.col(code) + 1)
    clamped = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    hit = (F.array_position(probs, F.array_max(probs)) == F.col(code) + 1).cast("double")
    return rows.groupBy(group).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg(-F.log(clamped)).alias("cross_entropy"),
        F.avg(hit).alias("accuracy"),
    )


def metric_rows(metrics: DataFrame, names: list[str], **fixed: str) -> DataFrame:
    """Long (…fixed…, metric, value) rows of a one-row-per-group metric table."""
    stacked = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in names]))
    cols = [F.lit(v).alias(k) for k, v in fixed.items()]
    return metrics.select(*cols, stacked.alias("_m")).select(*fixed.keys(), "_m.metric", "_m.value")
