"""Diagnosis classifiers and their scores.

Learners come from ``pyspark.ml``; where Spark lacks the method it is built
from Spark parts: the radial-kernel SVM uses random Fourier features
(JVM-side cosine expressions) with one-vs-rest linear SVMs, and the
regularised softmax booster fits one weighted regression tree per class and
round on second-order gradients, with leaf values -sum(g)/(sum(h)+lambda)
computed by a grouped aggregate.
"""

from __future__ import annotations

import math
import random
from dataclasses import dataclass, field

from pyspark.ml import Model
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC,
                                       NaiveBayes, OneVsRest, RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.operators import network
from cohortlab.session import cut_lineage

# Hidden layers of the diagnosis network.
HIDDEN_UNITS = [32, 32]


def assemble(df: DataFrame, cols: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=cols, outputCol=out).transform(df)


def _softmax_top(raw: Column, k: int) -> tuple[Column, Column]:
    """Index and softmax probability of the largest raw score."""
    arr = vector_to_array(raw)
    m = F.array_max(arr)
    exps = F.transform(arr, lambda v: F.exp(v - m))
    total = F.aggregate(exps, F.lit(0.0), lambda a, b: a + b)
    idx = F.array_position(arr, m) - 1
    return idx.cast("int"), (F.lit(1.0) / total)


def _finish(pred: DataFrame, k: int, prob_col: str | None) -> DataFrame:
    """``(row_id, label, prediction, probability)`` from a model output."""
    if prob_col is not None:
        p = F.element_at(vector_to_array(F.col(prob_col)), F.col("prediction").cast("int") + 1)
        return pred.select("row_id", F.col("label").cast("int").alias("label"),
                           F.col("prediction").cast("int").alias("prediction"), p.alias("probability"))
    idx, p = _softmax_top(F.col("rawPrediction"), k)
    return pred.select("row_id", F.col("label").cast("int").alias("label"),
                       F.col("prediction").cast("int").alias("prediction"), p.alias("probability"))


def fourier_features(cols: list[str], dim: int = 200, gamma: float | None = None, seed: int = 11) -> Column:
    """Random Fourier features of an RBF kernel exp(-gamma |x - y|^2):
    sqrt(2/D) cos(w.x + b) with w ~ N(0, 2 gamma), b ~ U(0, 2 pi). The
    weights are literal arrays and the products a higher-order function, so
    the expression stays small and runs in the JVM."""
    gamma = gamma if gamma is not None else 1.0 / len(cols)
    rng = random.Random(seed)
    scale = math.sqrt(2.0 / dim)
    rows = []
    for _ in range(dim):
        w = [rng.gauss(0.0, math.sqrt(2.0 * gamma)) for _ in cols]
        b = rng.uniform(0.0, 2.0 * math.pi)
        rows.append(F.struct(F.array(*[F.lit(v) for v in w]).alias("w"), F.lit(b).alias("b")))
    x = F.array(*[F.col(c).cast("double") for c in cols])
    feats = F.transform(F.array(*rows), lambda r: F.lit(scale) * F.cos(
        F.aggregate(F.zip_with(r["w"], x, lambda a, v: a * v), F.lit(0.0), lambda s, t: s + t) + r["b"]))
    return array_to_vector(feats)


@dataclass
class SoftmaxBooster:
    """Fitted regularised softmax booster: per round, one tree per class."""
    k: int
    rate: float
    base: list[float]
    trees: list[list[tuple[Model, dict[int, float]]]] = field(default_factory=list)

    def margins(self, df: DataFrame, features: str = "features") -> DataFrame:
        """Adds ``margin`` (array of k raw scores)."""
        out = df.withColumn("margin", F.array(*[F.lit(b) for b in self.base]))
        for r, per_class in enumerate(self.trees):
            for c, (tree, leaves) in enumerate(per_class):
                leaf_col = f"__leaf_{r}_{c}"
                out = tree.setLeafCol(leaf_col).setPredictionCol(f"__pred_{r}_{c}").transform(out)
                lookup = F.create_map(*[x for kv in leaves.items() for x in (F.lit(float(kv[0])), F.lit(kv[1]))])
                step = F.coalesce(F.element_at(lookup, F.col(leaf_col)), F.lit(0.0)) * F.lit(self.rate)
                out = out.withColumn("margin", F.transform(
                    "margin", lambda m, i: F.when(i == c, m + step).otherwise(m))).drop(leaf_col, f"__pred_{r}_{c}")
        return out

    def predict(self, df: DataFrame, features: str = "features") -> DataFrame:
        m = self.margins(df, features)
        mx = F.array_max("margin")
        exps = F.transform("margin", lambda v: F.exp(v - mx))
        total = F.aggregate(exps, F.lit(0.0), lambda a, b: a + b)
        return m.withColumn("prediction", (F.array_position("margin", mx) - 1).cast("double")) \
                .withColumn("probability_top", F.lit(1.0) / total)


def fit_softmax_booster(train: DataFrame, k: int = 3, rounds: int = 12, rate: float = 0.3,
                        depth: int = 4, lam: float = 1.0, features: str = "features",
                        label: str = "label") -> SoftmaxBooster:
    """Second-order softmax boosting [Chen and Guestrin, 2016] on Spark ML
    trees: each class tree is a weighted regression tree on -g/h (weight h),
    and leaf values are re-set to -sum(g)/(sum(h)+lambda) by a grouped sum.
    The working table is checkpointed every round to cut lineage."""
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    base = [math.log(max(counts.get(c, 0), 1) / total) for c in range(k)]
    model = SoftmaxBooster(k=k, rate=rate, base=base)
    work = cut_lineage(train.select(features, F.col(label).cast("int").alias("__y"),
                                    F.array(*[F.lit(b) for b in base]).alias("margin")))
    for r in range(rounds):
        mx = F.array_max("margin")
        exps = F.transform("margin", lambda v: F.exp(v - mx))
        tot = F.aggregate(exps, F.lit(0.0), lambda a, b: a + b)
        cur = work.withColumn("__p", F.transform(exps, lambda e: e / tot))
        per_class = []
        for c in range(k):
            p = F.col("__p")[c]
            g = p - (F.col("__y") == c).cast("double")
            h = F.greatest(p * (1 - p), F.lit(1e-6))
            data = cur.withColumn("__g", g).withColumn("__h", h).withColumn("__t", -F.col("__g") / F.col("__h"))
            tree = DecisionTreeRegressor(featuresCol=features, labelCol="__t", weightCol="__h",
                                         maxDepth=depth, minInstancesPerNode=5,
                                         leafCol="__leaf", seed=r * 31 + c).fit(data)
            leaves = {int(x["__leaf"]): float(x["v"]) for x in tree.transform(data).groupBy("__leaf").agg(
                (-F.sum("__g") / (F.sum("__h") + F.lit(lam))).alias("v")).collect()}
            tree.setLeafCol("")
            per_class.append((tree, leaves))
        model.trees.append(per_class)
        step = SoftmaxBooster(k=k, rate=rate, base=[0.0] * k, trees=[per_class])
        upd = step.margins(work.withColumnRenamed("margin", "__old"), features)
        work = cut_lineage(upd.select(features, "__y", F.zip_with("__old", "margin", lambda a, b: a + b).alias("margin")))
    return model


MODELS = ("naive_bayes", "kernel_svm", "decision_tree", "random_forest", "gradient_boosting",
          "regularized_boosting", "neural_network")


def fit_predict(name: str, train: DataFrame, test: DataFrame, cols: list[str], k: int = 3,
                seed: int = 42) -> DataFrame:
    """Fits one model on ``train`` (standardised features, ``label``) and
    returns ``(row_id, label, prediction, probability)`` for ``test``."""
    if name == "kernel_svm":
        # Materialise the kernel features once; the solver passes over them many times.
        tr = train.select("row_id", "label", fourier_features(cols).alias("features")).persist()
        te = test.select("row_id", "label", fourier_features(cols).alias("features"))
        m = OneVsRest(classifier=LinearSVC(maxIter=50, regParam=0.01)).fit(tr)
        return _finish(m.transform(te), k, None)
    if name == "neural_network":
        # Training ends by the loss on a share of the rows that the network doesn't learn from.
        net, _ = network.train_network(network.with_parts(train, cols, seed + 1), "row_id", HIDDEN_UNITS, k, seed=seed)
        return network.predict(test.select("row_id", "label", F.array(*cols).alias("x")), net)
    tr, te = assemble(train, cols), assemble(test, cols)
    if name == "regularized_boosting":
        booster = fit_softmax_booster(tr, k)
        pred = booster.predict(te)
        return pred.select("row_id", F.col("label").cast("int").alias("label"),
                           F.col("prediction").cast("int").alias("prediction"),
                           F.col("probability_top").alias("probability"))
    if name == "naive_bayes":
        est, prob = NaiveBayes(modelType="gaussian"), "probability"
    elif name == "decision_tree":
        est, prob = DecisionTreeClassifier(maxDepth=12, seed=seed), "probability"
    elif name == "random_forest":
        est, prob = RandomForestClassifier(numTrees=100, maxDepth=12, seed=seed), "probability"
    elif name == "gradient_boosting":
        est, prob = OneVsRest(classifier=GBTClassifier(maxIter=30, maxDepth=4, seed=seed)), None
    else:
        raise ValueError(f"unknown model {name}")
    return _finish(est.fit(tr).transform(te), k, prob)


# ---- scores ------------------------------------------------------------------

def confusion_matrix(pred: DataFrame, classes: list[int]) -> DataFrame:
    """``(label, prediction, n)`` for every class pair, zero-filled."""
    spark = pred.sparkSession
    grid = spark.createDataFrame([(a, b) for a in classes for b in classes], "label int, prediction int")
    counts = pred.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    return grid.join(counts, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def per_class(pred: DataFrame) -> DataFrame:
    """``(class, tp, fp, fn, support, precision, recall, f1)`` for every code
    seen as label or prediction; undefined ratios are 0."""
    lab = pred.groupBy(F.col("label").alias("cls")).agg(F.count(F.lit(1)).alias("support"))
    prd = pred.groupBy(F.col("prediction").alias("cls")).agg(F.count(F.lit(1)).alias("predicted"))
    tp = pred.where(F.col("label") == F.col("prediction")).groupBy(F.col("label").alias("cls")).agg(
        F.count(F.lit(1)).alias("tp"))
    j = lab.join(prd, "cls", "full").join(tp, "cls", "left").fillna(0, ["support", "predicted", "tp"])
    prec = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    rec = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    j = j.withColumn("precision", prec).withColumn("recall", rec)
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    return j.withColumn("f1", f1)


def classifier_metrics(pred: DataFrame) -> DataFrame:
    """One row: rows, accuracy and support-weighted precision, recall, F1."""
    pc = per_class(pred)
    w = pc.agg(F.sum("support").alias("s"),
               F.sum(F.col("precision") * F.col("support")).alias("wp"),
               F.sum(F.col("recall") * F.col("support")).alias("wr"),
               F.sum(F.col("f1") * F.col("support")).alias("wf"),
               F.sum("tp").alias("tp"))
    return w.select(F.col("s").cast("long").alias("rows"), (F.col("tp") / F.col("s")).alias("accuracy"),
                    (F.col("wp") / F.col("s")).alias("precision"), (F.col("wr") / F.col("s")).alias("recall"),
                    (F.col("wf") / F.col("s")).alias("f1"))


def class_report(pred: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, then macro and weighted means."""
    pc = per_class(pred).persist()
    rows = pc.select(F.col("cls").cast("string").alias("class_name"), "precision", "recall", "f1",
                     F.col("support").cast("long").alias("support"))
    macro = pc.agg(F.lit("macro avg").alias("class_name"), F.avg("precision").alias("precision"),
                   F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
                   F.sum("support").cast("long").alias("support"))
    s = F.sum("support")
    weighted = pc.agg(F.lit("weighted avg").alias("class_name"),
                      (F.sum(F.col("precision") * F.col("support")) / s).alias("precision"),
                      (F.sum(F.col("recall") * F.col("support")) / s).alias("recall"),
                      (F.sum(F.col("f1") * F.col("support")) / s).alias("f1"), s.cast("long").alias("support"))
    return rows.unionByName(macro).unionByName(weighted)
