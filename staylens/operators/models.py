"""Model inputs, classifiers and their presets as ``pyspark.ml`` stages.

The preprocessor is an Estimator whose fitted form is a PipelineModel of built-in stages
(``StringIndexerModel`` from fitted vocabularies, ``OneHotEncoder``, a ``SQLTransformer``
holding the train means and deviations, and ``VectorAssembler``), so any pipeline that
contains it saves and reloads with Spark ML persistence.
"""

from __future__ import annotations

import math

from pyspark import keyword_only
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier, LogisticRegression, OneVsRest, OneVsRestModel, RandomForestClassifier,
)
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.feature import IndexToString, OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasOutputCol, Param, Params, TypeConverters
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens import presets
from staylens.operators import metrics

FEATURES = "features"
LABEL = "label"


class ListingPreprocessor(Estimator, HasOutputCol):
    """One-hot categoricals (first level dropped, unseen or null all zeros) followed by
    numerics standardised with train mean and population deviation (null becomes 0, the
    train mean)."""

    categoricals = Param(Params._dummy(), "categoricals", "categorical columns", TypeConverters.toListString)
    numerics = Param(Params._dummy(), "numerics", "numeric columns", TypeConverters.toListString)

    @keyword_only
    def __init__(self, categoricals=None, numerics=None, outputCol=FEATURES):
        super().__init__()
        self._setDefault(categoricals=presets.MODEL_CATEGORICALS, numerics=presets.MODEL_NUMERICS,
                         outputCol=FEATURES)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        cats = self.getOrDefault(self.categoricals)
        nums = self.getOrDefault(self.numerics)
        out = self.getOrDefault(self.outputCol)
        levels = {}
        for c in cats:
            vals = [r[0] for r in dataset.where(F.col(c).isNotNull()).select(c).distinct().orderBy(c).collect()]
            levels[c] = vals[1:]
        stats = dataset.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in nums],
                            *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in nums]).first()
        stages, vectors = [], []
        for c in cats:
            if not levels[c]:
                continue
            stages.append(StringIndexerModel.from_labels(levels[c], inputCol=c, outputCol=f"{c}__idx",
                                                          handleInvalid="keep"))
            vectors.append(f"{c}__vec")
        exprs = []
        for c in nums:
            m, s = stats[f"m_{c}"], stats[f"s_{c}"]
            m = 0.0 if m is None else float(m)
            s = 1.0 if (s is None or s == 0 or math.isnan(s)) else float(s)
            exprs.append(f"coalesce((CAST(`{c}` AS DOUBLE) - ({m!r})) / ({s!r}), 0.0) AS `{c}__z`")
        if exprs:
            stages.append(SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__"))
        indexed = PipelineModel(stages).transform(dataset.limit(0)) if stages else dataset
        if vectors:
            enc = OneHotEncoder(inputCols=[f"{c}__idx" for c in cats if levels[c]], outputCols=vectors,
                                dropLast=True, handleInvalid="error").fit(indexed)
            stages.append(enc)
        stages.append(VectorAssembler(inputCols=vectors + [f"{c}__z" for c in nums], outputCol=out))
        return PipelineModel(stages)


def class_labels(train: DataFrame, label_col: str = presets.TARGET) -> list[str]:
    """Distinct non-null train classes in code-point order; a class's code is its position."""
    return [r[0] for r in train.where(F.col(label_col).isNotNull()).select(label_col).distinct()
            .orderBy(label_col).collect()]


def add_label(df: DataFrame, labels: list[str], label_col: str = presets.TARGET) -> DataFrame:
    """Double class code (null for a class not among ``labels``)."""
    codes = F.create_map(*[x for i, c in enumerate(labels) for x in (F.lit(c), F.lit(float(i)))])
    return df.withColumn(LABEL, F.try_element_at(codes, F.col(label_col)))


def class_weights(df: DataFrame, label_col: str = presets.TARGET, strategy: str = "balanced", weights=None) -> dict:
    """Per-class weights: N/(K·n) ('balanced'), sqrt(N/n) ('sqrt') or a given map."""
    counts = {r[0]: r[1] for r in df.groupBy(label_col).count().collect()}
    n, k = sum(counts.values()), len(counts)
    if strategy == "balanced":
        return {c: n / (k * v) for c, v in counts.items()}
    if strategy == "sqrt":
        return {c: math.sqrt(n / v) for c, v in counts.items()}
    if strategy == "custom" and weights is not None:
        return dict(weights)
    raise ValueError(f"unknown weighting strategy {strategy!r}")


def with_weights(df: DataFrame, weights: dict, label_col: str = presets.TARGET, out: str = "weight") -> DataFrame:
    m = F.create_map(*[x for k, v in weights.items() if k is not None for x in (F.lit(k), F.lit(float(v)))])
    w = F.try_element_at(m, F.col(label_col)) if weights else F.lit(1.0)
    return df.withColumn(out, F.coalesce(w, F.lit(1.0)))


# ---- presets ---------------------------------------------------------------------------------

# Training-speed settings only (the fitted trees are the same): a larger budget for split
# statistics so more nodes are split per data pass, and, for deep forests, node ids cached
# between levels instead of shipping the trees to every task.
TREE_SPEED = {"maxMemoryInMB": 1024}
DEEP_TREE_SPEED = {**TREE_SPEED, "cacheNodeIds": True}


# Spark looks for the split points of numbers in about this many rows.
SPLIT_ROWS = 10_000
# Categories with more values than this are put in order; of fewer, Spark tries every combination (at 32 bins).
MOST_COMBINED_VALUES = 5


def ordered_flags(rows: DataFrame, features: str = FEATURES) -> DataFrame:
    """The same vectors, whose 0/1 inputs are described so that a forest keeps one histogram for each.

    With three or more classes, trees count two-valued categories by trying their combinations, which takes
    several times as long and finds the same split.  So flags are described as numbers.  Only one so rare that the
    rows searched for split points may all lack it becomes a category with an order, which needs no such search.
    """
    described = rows.schema[features].metadata.get("ml_attr", {})
    flags = [a["idx"] for a in described.get("attrs", {}).get("binary", [])]
    if not flags:
        return rows
    seen = rows.select(Summarizer.metrics("count", "numNonZeros").summary(F.col(features)).alias("s")).first()["s"]
    n, ones = seen["count"], seen["numNonZeros"]
    enough = 30 * n / SPLIT_ROWS if n > SPLIT_ROWS else 0  # 30 expected among the rows searched
    rare = [{"idx": i, "num_vals": MOST_COMBINED_VALUES + 1} for i in flags if min(ones[i], n - ones[i]) < enough]
    attributes = {"num_attrs": len(ones), **({"attrs": {"nominal": rare}} if rare else {})}
    return rows.withColumn(features, F.col(features).alias(features, metadata={"ml_attr": attributes}))


class FlagForest(RandomForestClassifier):
    """Random forest whose 0/1 inputs are counted as by ``ordered_flags``."""

    def _fit(self, dataset: DataFrame):
        return super()._fit(ordered_flags(dataset, self.getFeaturesCol()))


def _gbt(**kw) -> GBTClassifier:
    return GBTClassifier(featuresCol=FEATURES, labelCol=LABEL, seed=presets.SEED, **TREE_SPEED, **kw)


def preset(name: str, weight_col: str | None = None):
    """The fixed-parameter classifier of each model preset."""
    if name == "logistic_regression":
        return LogisticRegression(featuresCol=FEATURES, labelCol=LABEL, family="multinomial", maxIter=1000,
                                  tol=1e-4, elasticNetParam=0.0, standardization=False,
                                  weightCol=weight_col or "weight")
    if name == "random_forest":
        return FlagForest(featuresCol=FEATURES, labelCol=LABEL, numTrees=200, maxDepth=20, minInstancesPerNode=2,
                          featureSubsetStrategy="sqrt", bootstrap=True, seed=presets.SEED,
                          weightCol=weight_col or "weight", **DEEP_TREE_SPEED)
    if name == "gradient_boosting":
        return OneVsRest(classifier=_gbt(maxIter=200, maxDepth=5, stepSize=0.05, subsamplingRate=0.9),
                         featuresCol=FEATURES, labelCol=LABEL, parallelism=3)
    if name == "boosting_column_sampled":
        return OneVsRest(classifier=_gbt(maxIter=250, maxDepth=7, stepSize=0.05, subsamplingRate=0.9,
                                         featureSubsetStrategy="0.9", minInstancesPerNode=2),
                         featuresCol=FEATURES, labelCol=LABEL, parallelism=3)
    if name == "boosting_early_stop":
        return OneVsRest(classifier=_gbt(maxIter=250, maxDepth=10, stepSize=0.1, minInstancesPerNode=50,
                                         maxBins=255, validationIndicatorCol="is_validation", validationTol=0.0),
                         featuresCol=FEATURES, labelCol=LABEL, parallelism=3)
    if name == "boosting_balanced":
        return OneVsRest(classifier=_gbt(maxIter=250, maxDepth=7, stepSize=0.07, maxBins=64),
                         featuresCol=FEATURES, labelCol=LABEL, weightCol=weight_col or "weight", parallelism=3)
    raise ValueError(f"unknown model preset {name!r}")


WEIGHTED = {"logistic_regression", "random_forest", "boosting_balanced"}


def regularisation(model_name: str, n_weighted: float, c: float = 1.0) -> dict:
    """Spark's regParam for an inverse strength C relative to the sum of weighted row losses."""
    if model_name == "logistic_regression":
        return {"regParam": 1.0 / (c * n_weighted)}
    return {}


# ---- scoring ---------------------------------------------------------------------------------

def training_pipeline(classifier, labels: list[str]) -> Pipeline:
    """Preprocessor, classifier, and the class names (persisted with the model) for decoding."""
    return Pipeline(stages=[ListingPreprocessor(), classifier,
                            IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels)])


ROWS_PER_PARTITION = 200_000
BOOSTED_ROWS_PER_PARTITION = 15_000  # trees do much more work per row and pass than a linear model


def training_rows(train: DataFrame, label_col: str = presets.TARGET, min_partitions: int = 1,
                  per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Rows with a known class, in partitions of about ``per_partition`` rows.

    Iterative learners run one job per pass; tiny partitions only add scheduling cost,
    while large inputs keep one partition per ``per_partition`` rows.
    """
    rows = add_label(train.where(F.col(label_col).isNotNull()), class_labels(train, label_col), label_col)
    n = rows.count()
    cap = max(1, train.sparkSession.sparkContext.defaultParallelism * 4)
    parts = max(min_partitions, min(cap, math.ceil(n / per_partition)))
    return rows.repartition(parts)


def prepared_rows(train: DataFrame, name: str, label_col: str = presets.TARGET,
                  validation_fraction: float = 0.1) -> DataFrame:
    """Training rows with class weights and validation flags where the preset uses them."""
    # Forests do heavy work per pass and few passes, so they use every core even on small input.
    spread = train.sparkSession.sparkContext.defaultParallelism if name == "random_forest" else 1
    boosted = "boosting" in name
    rows = training_rows(train, label_col, spread, BOOSTED_ROWS_PER_PARTITION if boosted else ROWS_PER_PARTITION)
    if name in WEIGHTED:
        rows = with_weights(rows, class_weights(rows, label_col), label_col)
    if name == "boosting_early_stop":
        from staylens.operators.features import seeded_unit_hash
        keys = [c for c in train.columns if c not in presets.GROUP_STATISTICS]
        rows = rows.withColumn("is_validation", seeded_unit_hash(keys, presets.SEED + 1) < validation_fraction)
    return rows


def fit_model(train: DataFrame, name: str, label_col: str = presets.TARGET, params: dict | None = None,
              validation_fraction: float = 0.1, preprocessor: PipelineModel | None = None) -> PipelineModel:
    """Fit one preset on train rows with known class; weights and validation flags as needed.

    With a fitted ``preprocessor``, ``train`` already holds its vectors, for instance rebalanced ones;
    the result still starts from listing rows.
    """
    rows = prepared_rows(train, name, label_col, validation_fraction).cache()
    clf = preset(name)
    extra = dict(params or {})
    if name == "logistic_regression" and "regParam" not in extra:
        n_weighted = rows.count()  # balanced weights sum to the row count
        extra.update(regularisation(name, n_weighted, extra.pop("C", 1.0)))
    extra.pop("C", None)
    extra.pop("solver", None)
    if extra:
        target = clf.getClassifier() if isinstance(clf, OneVsRest) else clf
        target = target.copy({target.getParam(k): v for k, v in extra.items()})
        clf = clf.setClassifier(target) if isinstance(clf, OneVsRest) else target
    pipeline = training_pipeline(clf, class_labels(train, label_col))
    if preprocessor is None:
        model = pipeline.fit(rows)
    else:
        model = PipelineModel([preprocessor, *Pipeline(stages=pipeline.getStages()[1:]).fit(rows).stages])
    rows.unpersist()
    return model


def model_labels(model: PipelineModel) -> list[str]:
    for stage in model.stages:
        if isinstance(stage, IndexToString):
            return list(stage.getLabels())
    raise ValueError("pipeline has no class names")


def class_probabilities(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Transform and add ``probs`` (array in label order, summing to 1) and ``predicted``.

    One-vs-rest boosted models give per-class margins; each becomes a logistic probability
    and the three are normalised.  Ties go to the alphabetically first class.
    """
    labels = model_labels(model)
    scored = model.transform(df)
    clf = [st for st in model.stages if not isinstance(st, (PipelineModel, IndexToString))][-1]
    if isinstance(clf, OneVsRestModel):
        raw = vector_to_array("rawPrediction")
        p = F.transform(raw, lambda m: F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * m)))
    else:
        p = vector_to_array("probability")
    scored = scored.withColumn("__p", p)
    total = F.aggregate("__p", F.lit(0.0), lambda a, x: a + x)
    scored = scored.withColumn("probs", F.transform("__p", lambda x: x / total))
    best = F.array_position("probs", F.array_max("probs"))
    names = F.array(*[F.lit(x) for x in labels])
    return scored.withColumn("predicted", F.element_at(names, best.cast("int"))).drop("__p")


def prediction_rows(model: PipelineModel, df: DataFrame, label_col: str = presets.TARGET) -> DataFrame:
    """actual, predicted and the three class probabilities (0 for a class unseen in train)."""
    labels = model_labels(model)
    scored = class_probabilities(model, df)
    cols = {presets.HIGH: "p_high", presets.MEDIUM: "p_medium", presets.VERY_HIGH: "p_very_high"}
    probs = [
        (F.element_at("probs", labels.index(cls) + 1) if cls in labels else F.lit(0.0)).alias(name)
        for cls, name in cols.items()
    ]
    return scored.select(F.col(label_col).alias("actual"), "predicted", *probs)


def majority_class(train: DataFrame, label_col: str = presets.TARGET):
    top = (train.where(F.col(label_col).isNotNull()).groupBy(label_col).count()
           .orderBy(F.col("count").desc(), F.col(label_col).asc()).limit(1).collect())
    return top[0][0] if top else None


def majority_rows(train: DataFrame, test: DataFrame, label_col: str = presets.TARGET) -> DataFrame:
    m = majority_class(train, label_col)
    one = lambda cls: F.lit(1.0 if m == cls else 0.0)
    return test.select(F.col(label_col).alias("actual"), F.lit(m).alias("predicted"),
                       one(presets.HIGH).alias("p_high"), one(presets.MEDIUM).alias("p_medium"),
                       one(presets.VERY_HIGH).alias("p_very_high"))


class MacroF1Evaluator(Evaluator):
    """Macro F1 over the labels present in truth or prediction (0 for 0/0), larger is better."""

    def __init__(self, labelCol: str = LABEL, predictionCol: str = "prediction"):
        super().__init__()
        self.labelCol, self.predictionCol = labelCol, predictionCol

    def _evaluate(self, dataset: DataFrame) -> float:
        cells = metrics.confusion_cells(
            dataset.withColumn("__g", F.lit(0)), ("__g",),
            F.col(self.labelCol).cast("string"), F.col(self.predictionCol).cast("string"))
        row = metrics.standard_metrics(cells, ("__g",)).first()
        return float(row["f1_macro"]) if row else 0.0

    def isLargerBetter(self) -> bool:
        return True
