"""Modelling jobs: label codes, model inputs, class weights and targets, the model presets,
search, run logging, persistence and batch scoring."""

from __future__ import annotations

import math
import random
import time

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens import presets
from staylens.operators import metrics, models, selection, serving
from staylens.operators.balance import rebalance as balance_rows
from staylens.operators.features import hash_rank, seeded_unit_hash, stratified_folds
from staylens.plans import stages
from staylens.session import output_path, source_key
from staylens.sources.tables import read_table, source_state, write_json, write_parquet

TARGET = presets.TARGET
_fitted: dict[tuple, str] = {}


def train_split(spark, source_dir) -> DataFrame:
    return stages.train_rows(spark, source_dir)


def test_split(spark, source_dir) -> DataFrame:
    return stages.test_rows(spark, source_dir)


def model_path(spark: SparkSession, source_dir: str, name: str) -> str:
    return output_path(spark, source_key(source_dir), "models", name)


def fitted(spark: SparkSession, source_dir: str, name: str) -> PipelineModel:
    """The preset fitted on the train split, saved once per application and reloaded."""
    key = (spark.sparkContext.applicationId, source_dir, name, source_state(spark, source_dir))
    if key not in _fitted:
        model = models.fit_model(train_split(spark, source_dir), name)
        path = model_path(spark, source_dir, name)
        model.write().overwrite().save(path)
        _fitted[key] = path
    return PipelineModel.load(_fitted[key])


def _test_predictions(spark, source_dir, name) -> DataFrame:
    return models.prediction_rows(fitted(spark, source_dir, name), test_split(spark, source_dir))


# ---- labels, inputs, weights ---------------------------------------------------------------

def encode_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alphabetical class codes fitted on train; test classes unseen in train get null."""
    train = train_split(spark, source_dir)
    labels = models.class_labels(train)
    codes = F.create_map(*[x for i, c in enumerate(labels) for x in (F.lit(c), F.lit(i))])
    both = stages.ready_split(spark, source_dir).where(F.col(TARGET).isNotNull())
    return both.groupBy("split", TARGET).agg(F.count(F.lit(1)).alias("n")).select(
        "split", TARGET, "n", F.try_element_at(codes, F.col(TARGET)).cast("int").alias("code"))


def preprocess_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model input vectors, fitted on train and applied to both splits."""
    prep = models.ListingPreprocessor().fit(train_split(spark, source_dir))
    both = stages.ready_split(spark, source_dir)
    return prep.transform(both).select("split", TARGET, vector_to_array(models.FEATURES).alias("features"))


def sample_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    train = train_split(spark, source_dir)
    counts = train.groupBy(TARGET).agg(F.count(F.lit(1)).alias("n"))
    tot = counts.agg(F.sum("n").alias("__rows"), F.count(F.lit(1)).alias("__classes"))
    return counts.crossJoin(tot).select(
        TARGET, "n", (F.col("__rows") / (F.col("__classes") * F.col("n"))).alias("balanced"),
        F.sqrt(F.col("__rows") / F.col("n")).alias("sqrt"))


def resample_targets(spark: SparkSession, source_dir: str, ratios=(0.5, 0.6)) -> DataFrame:
    train = train_split(spark, source_dir).where(F.col(TARGET).isNotNull())
    counts = {r[0]: r[1] for r in train.groupBy(TARGET).count().collect()}
    rows = []
    if counts:
        top = max(counts.values())
        for ratio in ratios:
            target = math.floor(ratio * top)
            rows += [(float(ratio), c, int(n), int(target)) for c, n in sorted(counts.items()) if n < target]
    return spark.createDataFrame(rows, "ratio double, rating_category string, n bigint, target bigint")


# ---- model presets ------------------------------------------------------------------------

def majority_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.majority_rows(train_split(spark, source_dir), test_split(spark, source_dir))


def logistic_regression(spark, source_dir):
    return _test_predictions(spark, source_dir, "logistic_regression")


def random_forest(spark, source_dir):
    return _test_predictions(spark, source_dir, "random_forest")


def gradient_boosting(spark, source_dir):
    return _test_predictions(spark, source_dir, "gradient_boosting")


def boosting_column_sampled(spark, source_dir):
    return _test_predictions(spark, source_dir, "boosting_column_sampled")


def boosting_early_stop(spark, source_dir):
    return _test_predictions(spark, source_dir, "boosting_early_stop")


def boosting_balanced(spark, source_dir):
    return _test_predictions(spark, source_dir, "boosting_balanced")


# ---- search -------------------------------------------------------------------------------

LR_GRID = [{"C": c, "solver": s} for c in (0.01, 0.1, 1.0, 10.0) for s in ("lbfgs", "sag")]
RF_GRID = [
    {"numTrees": t, "maxDepth": d, "minSamplesSplit": sp, "minInstancesPerNode": lf, "featureSubsetStrategy": f}
    for t in (100, 200, 300) for d in (10, 20, 30, None) for sp in (2, 5, 10) for lf in (1, 2, 4)
    for f in ("sqrt", "log2")
]
MAX_TREE_DEPTH = 30  # Spark's deepest tree; an unlimited depth maps to it


def _param_text(p: dict) -> str:
    return ", ".join(f"{k}={'None' if v is None else v}" for k, v in p.items()) or "preset"


def _spark_params(model_name: str, p: dict, n_weighted: float) -> dict:
    """Map a search candidate, written with the usual hyperparameter names, to Spark parameters.

    A solver choice has no Spark counterpart (one optimiser serves both) and neither has a
    minimum split size; both stay in the candidate text only.
    """
    if model_name == "logistic_regression":
        return {"regParam": 1.0 / (p.get("C", 1.0) * n_weighted)}
    if model_name == "random_forest" and p:
        return {"numTrees": p["numTrees"], "maxDepth": MAX_TREE_DEPTH if p["maxDepth"] is None else p["maxDepth"],
                "minInstancesPerNode": p["minInstancesPerNode"], "featureSubsetStrategy": p["featureSubsetStrategy"]}
    return dict(p)


def cross_validate(train: DataFrame, model_name: str, candidates: list[dict], folds: int = 3,
                   seed: int = presets.SEED, parallelism: int = 8):
    """Stratified k-fold search scored by macro F1; returns (rows, best candidate, fitted best)."""
    candidates = candidates or [{}]  # no grid: the preset alone
    rows = models.prepared_rows(train, model_name)
    keys = [c for c in train.columns if c not in presets.GROUP_STATISTICS]
    rows = stratified_folds(rows, TARGET, folds, seed, "fold", key_columns=keys).cache()
    n = rows.count()
    n_fit = n * (folds - 1) / folds
    clf = models.preset(model_name)
    pipeline = models.training_pipeline(clf, models.class_labels(train))
    maps = [{clf.getParam(k): v for k, v in _spark_params(model_name, c, n_fit).items()} for c in candidates]
    cv = CrossValidator(estimator=pipeline, estimatorParamMaps=maps, evaluator=models.MacroF1Evaluator(),
                        foldCol="fold", numFolds=folds, parallelism=parallelism, seed=seed)
    cvm = cv.fit(rows)
    scores = list(cvm.avgMetrics)
    order = sorted(range(len(candidates)), key=lambda i: (-scores[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    out = [(_param_text(c), float(scores[i]), rank[i]) for i, c in enumerate(candidates)]
    best = candidates[order[0]]
    refit = models.fit_model(train, model_name, params=_spark_params(model_name, best, n))
    rows.unpersist()
    return out, best, float(scores[order[0]]), refit


def _search_rows(spark, out) -> DataFrame:
    return spark.createDataFrame(out, "candidate string, mean_macro_f1 double, rank int")


def grid_search_cv(spark: SparkSession, source_dir: str) -> DataFrame:
    """All eight logistic-regression candidates under stratified 3-fold CV; the best is refitted."""
    out, _, _, refit = cross_validate(train_split(spark, source_dir), "logistic_regression", LR_GRID)
    refit.write().overwrite().save(model_path(spark, source_dir, "logistic_regression_grid"))
    return _search_rows(spark, out)


def sample_candidates(grid: list[dict], n: int = 10, seed: int = presets.SEED) -> list[dict]:
    picks = random.Random(seed).sample(range(len(grid)), min(n, len(grid)))
    return [grid[i] for i in picks]


def random_search_cv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten random-forest candidates drawn with seed 42 from the 216-candidate grid."""
    out, _, _, refit = cross_validate(train_split(spark, source_dir), "random_forest", sample_candidates(RF_GRID))
    refit.write().overwrite().save(model_path(spark, source_dir, "random_forest_random"))
    return _search_rows(spark, out)


# ---- runs, persistence, suite ---------------------------------------------------------------

RUN_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()), T.StructField("best_params", T.StringType()),
    T.StructField("cv_macro_f1", T.DoubleType()), T.StructField("n_train", T.LongType()),
    T.StructField("n_test", T.LongType()), T.StructField("accuracy", T.DoubleType()),
    T.StructField("f1_macro", T.DoubleType()), T.StructField("f1_weighted", T.DoubleType()),
    T.StructField("balanced_accuracy", T.DoubleType()), T.StructField("train_accuracy", T.DoubleType()),
    T.StructField("train_macro_f1", T.DoubleType()),
    T.StructField("confusion", T.ArrayType(T.ArrayType(T.LongType()))), T.StructField("seconds", T.DoubleType()),
])


def _scores(pred: DataFrame) -> dict:
    cells = metrics.confusion_cells(pred.withColumn("__g", F.lit(0)), ("__g",)).cache()
    m = metrics.standard_metrics(cells, ("__g",)).first()
    cm = cells.collect()
    cells.unpersist()
    labels = sorted({r["actual"] for r in cm if r["actual"] is not None} | {r["predicted"] for r in cm if r["predicted"] is not None})
    counts = {(r["actual"], r["predicted"]): r["n"] for r in cm}
    matrix = [[int(counts.get((a, p), 0)) for p in labels] for a in labels]
    return {"accuracy": m["accuracy"], "f1_macro": m["f1_macro"], "f1_weighted": m["f1_weighted"],
            "balanced_accuracy": m["balanced_accuracy"], "confusion": matrix}


def fit_rebalanced(spark: SparkSession, source_dir: str, model_name: str, method: str) -> tuple[PipelineModel, int]:
    """Fit one preset on rebalanced training vectors; the pipeline, and the number of vectors.

    The vectors come from a preprocessor fitted on the train rows as they are, which becomes part of
    the pipeline.  Test rows are never resampled.
    """
    path = stages.stage_path(spark, source_dir, f"rebalanced/{method}")
    rows = write_parquet(balance_rows(training_vectors(spark, source_dir), method, presets.SEED), path)
    vectors = rows.select(F.col("label").alias(TARGET), array_to_vector("features").alias(models.FEATURES))
    prep = models.ListingPreprocessor().fit(train_split(spark, source_dir).where(F.col(TARGET).isNotNull()))
    return models.fit_model(vectors, model_name, preprocessor=prep), rows.count()


def train_and_log(spark: SparkSession, source_dir: str, model_name: str = "logistic_regression",
                  search: str = "fixed", balance: str = "none") -> DataFrame:
    """Fit one preset with its search, score both splits, save the pipeline and append a run.

    ``balance`` names a resampling of the training vectors (see ``staylens.operators.balance``); a
    search always uses the rows as they are, since synthetic rows would leak between its folds.
    """
    if balance != "none" and search != "fixed":
        raise ValueError("a search can't be combined with rebalancing")
    train, test = train_split(spark, source_dir), test_split(spark, source_dir)
    start, n_train = time.time(), train.count()
    cv_score, params = None, "preset" if balance == "none" else f"preset, balance={balance}"
    if model_name == "majority_baseline":
        test_pred = models.majority_rows(train, test)
        train_pred = models.majority_rows(train, train)
        model = None
    elif balance != "none":
        model, n_train = fit_rebalanced(spark, source_dir, model_name, balance)
    elif search == "fixed":
        model = models.fit_model(train, model_name)
    else:
        grid = LR_GRID if model_name == "logistic_regression" else RF_GRID
        cands = grid if search == "grid" else sample_candidates(grid)
        _, best, cv_score, model = cross_validate(train, model_name, cands)
        params = _param_text(best)
    seconds = time.time() - start
    if model is not None:
        model.write().overwrite().save(model_path(spark, source_dir, model_name))
        test_pred = models.prediction_rows(model, test)
        train_pred = models.prediction_rows(model, train)
    te, tr = _scores(test_pred), _scores(train_pred)
    row = (model_name, params, cv_score, n_train, test.count(), te["accuracy"], te["f1_macro"],
           te["f1_weighted"], te["balanced_accuracy"], tr["accuracy"], tr["f1_macro"], te["confusion"], seconds)
    run = spark.createDataFrame([row], RUN_SCHEMA)
    run.write.mode("append").parquet(output_path(spark, source_key(source_dir), "runs"))
    return run


def model_roundtrip(spark: SparkSession, source_dir: str, model_name: str = "logistic_regression") -> DataFrame:
    """Save a fitted pipeline under its name and as the default, reload it, compare predictions."""
    model = fitted(spark, source_dir, model_name)
    named, default = model_path(spark, source_dir, f"{model_name}_saved"), model_path(spark, source_dir, "default")
    model.write().overwrite().save(named)
    model.write().overwrite().save(default)
    reloaded = PipelineModel.load(named)
    keyed = test_split(spark, source_dir).withColumn("__row", F.monotonically_increasing_id()).checkpoint()
    a = models.class_probabilities(model, keyed).select("__row", F.col(TARGET).alias("actual"),
                                                          F.col("predicted").alias("predicted_before"),
                                                          F.col("probs").alias("__pa"))
    b = models.class_probabilities(reloaded, keyed).select("__row", F.col("predicted").alias("predicted_after"),
                                                             F.col("probs").alias("__pb"))
    return a.join(b, "__row").select(
        "actual", "predicted_before", "predicted_after",
        ((F.col("predicted_before") == F.col("predicted_after")) & (F.col("__pa") == F.col("__pb"))).alias("same"))


DEFAULT_SUITE = ("majority_baseline", "logistic_regression", "random_forest")


def train_models_suite(spark: SparkSession, source_dir: str, models_to_train=DEFAULT_SUITE,
                       search: str = "fixed", balance: str = "none") -> DataFrame:
    """Train the chosen models, log a run each, and save the best pipeline as the default.

    A failing model is recorded with its error and does not stop the others.  The best model
    is chosen by cross-validated macro F1 when a search ran, else by test macro F1.
    ``balance`` names a resampling of the training rows (see ``staylens.operators.balance``).
    """
    results = []
    for name in models_to_train:
        try:
            own = ("fixed", "none") if name == "majority_baseline" else (search, balance)
            run = train_and_log(spark, source_dir, name, *own).first()
            results.append((name, "ok", run["best_params"], run["cv_macro_f1"], run["accuracy"], run["f1_macro"]))
        except Exception as exc:  # one failure must not stop the suite
            results.append((name, f"failed: {type(exc).__name__}: {exc}", None, None, None, None))
    ok = [r for r in results if r[1] == "ok" and r[0] != "majority_baseline"]
    best = max(ok, key=lambda r: ((r[3] if r[3] is not None else -1.0), r[5] or 0.0))[0] if ok else None
    if best:
        PipelineModel.load(model_path(spark, source_dir, best)).write().overwrite().save(
            model_path(spark, source_dir, "default"))
        _fitted[_default_key(spark, source_dir)] = model_path(spark, source_dir, "default")
    rows = [(*r, r[0] == best) for r in results]
    return spark.createDataFrame(rows, "model_name string, status string, best_params string, cv_macro_f1 double, "
                                       "accuracy double, f1_macro double, is_best boolean")


def _default_key(spark: SparkSession, source_dir: str) -> tuple:
    return spark.sparkContext.applicationId, source_dir, "default", source_state(spark, source_dir)


def default_model(spark: SparkSession, source_dir: str) -> PipelineModel:
    """The default saved pipeline of this source; trains the default suite when none exists."""
    key = _default_key(spark, source_dir)
    if key not in _fitted:
        train_models_suite(spark, source_dir)
    return PipelineModel.load(_fitted[key])


# ---- scoring --------------------------------------------------------------------------------

def ranked_probabilities(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds ``predicted`` and ``ranked`` (classes by probability descending, ties by name)."""
    labels = models.model_labels(model)
    scored = models.class_probabilities(model, df)
    pairs = F.arrays_zip(F.array(*[F.lit(x) for x in labels]).alias("label"), F.col("probs").alias("probability"))
    ranked = F.array_sort(pairs, lambda a, b: F.when(a["probability"] > b["probability"], -1)
                          .when(a["probability"] < b["probability"], 1)
                          .when(a["label"] < b["label"], -1).when(a["label"] > b["label"], 1).otherwise(0))
    return scored.withColumn("ranked", F.transform(ranked, lambda s: F.struct(
        s["label"].alias("label"), s["probability"].alias("probability"))))


def score_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch-score featured listings with the saved default model and write the scores."""
    model = default_model(spark, source_dir)
    out = ranked_probabilities(model, stages.featured(spark, source_dir)).select(
        F.col("id").cast("bigint"), F.element_at("ranked", 1)["label"].alias("predicted"), "ranked")
    path = output_path(spark, source_key(source_dir), "scored_listings")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _requests(spark, source_dir) -> DataFrame:
    return read_table(spark, source_dir, "prediction_requests")


def serving_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return serving.serving_features(_requests(spark, source_dir), stages.featured(spark, source_dir))


def score_request_rows(model: PipelineModel, inputs: DataFrame) -> DataFrame:
    """request_id, predicted_class and a class → probability map."""
    labels = models.model_labels(model)
    scored = models.class_probabilities(model, inputs)
    probs = F.map_from_arrays(F.array(*[F.lit(x) for x in labels]), F.col("probs"))
    return scored.select("request_id", F.col("predicted").alias("predicted_class"), probs.alias("probabilities"))


def score_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each distinct serving request with the saved default model; write the scores."""
    model = default_model(spark, source_dir)
    out = score_request_rows(model, serving_features(spark, source_dir))
    path = output_path(spark, source_key(source_dir), "scored_requests")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def host_actionability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which single improvements would change the predicted class of a request?

    The share of requests that any of them changes is written beside the result.
    """
    variants = serving.serving_features(serving.with_actions(_requests(spark, source_dir)), stages.featured(spark, source_dir),
                                        keys=("request_id", "action"))
    scored = models.class_probabilities(default_model(spark, source_dir), variants)
    path = stages.stage_path(spark, source_dir, "host_actionability")
    effects = write_parquet(serving.action_effects(scored), f"{path}/effects")
    changed = effects.groupBy("request_id").agg(F.max("changed").alias("changed"))
    write_json(changed.agg(F.count("*").alias("requests"), F.avg(F.col("changed").cast("int")).alias("share_changed")),
               f"{path}/summary")
    return effects


def feature_importance(spark: SparkSession, source_dir: str, repeats: int = 5) -> DataFrame:
    """Loss of the random forest's macro F1 on test rows when one input is shuffled among them."""
    rows = test_split(spark, source_dir).where(F.col(TARGET).isNotNull())
    model = fitted(spark, source_dir, "random_forest")

    def quality(tested: DataFrame, *group: str) -> DataFrame:
        cells = metrics.confusion_cells(models.class_probabilities(model, tested), group, actual=TARGET)
        return metrics.standard_metrics(cells, group).select(*group, F.round("f1_macro", 12).alias("f1"))

    shuffled = selection.shuffled_inputs(rows, presets.MODEL_CATEGORICALS + presets.MODEL_NUMERICS, repeats, presets.SEED)
    base = quality(rows.withColumn("all", F.lit(1)), "all").select(F.col("f1").alias("base_f1"))
    loss = quality(shuffled, "feature", "repeat").crossJoin(base).groupBy("feature", "base_f1").agg(
        F.round(F.avg(F.col("base_f1") - F.col("f1")), 12).alias("importance"))
    return loss.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("importance"), "feature")))


# ---- neighbours and rebalancing -------------------------------------------------------------

def training_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train rows encoded by the train-fitted preprocessor: (rid, label, features), written once."""
    def build():
        train = train_split(spark, source_dir).where(F.col(TARGET).isNotNull())
        prep = models.ListingPreprocessor().fit(train)
        # Numbered by content, so that draws by number are the same for any partitioning.
        keys = [c for c in train.columns if c not in presets.GROUP_STATISTICS]
        numbered = hash_rank(train.withColumns({"__all": F.lit(0), "__h": seeded_unit_hash(keys)}), "__all", "__h", "rid")
        vec = prep.transform(numbered).select(F.col(TARGET).alias("label"),
                                              vector_to_array(models.FEATURES).alias("features"), "rid")
        return vec
    return stages.stage_table(spark, source_dir, "training_vectors", build)


def smote(spark: SparkSession, source_dir: str) -> DataFrame:
    from staylens.operators import balance
    return balance.smote(training_vectors(spark, source_dir), 0.5, 5, presets.SEED)


def borderline_smote(spark: SparkSession, source_dir: str) -> DataFrame:
    from staylens.operators import balance
    return balance.borderline_smote(training_vectors(spark, source_dir), 0.6, 5, 10, presets.SEED)


def smote_tomek(spark: SparkSession, source_dir: str) -> DataFrame:
    from staylens.operators import balance
    return balance.smote_tomek(training_vectors(spark, source_dir), 0.6, 5, presets.SEED)


def rebalance(spark: SparkSession, source_dir: str, method: str = "smote_tomek") -> DataFrame:
    from staylens.operators import balance
    return balance.rebalance(training_vectors(spark, source_dir), method, presets.SEED)


def knn_classifier(spark: SparkSession, source_dir: str, k: int = 7) -> DataFrame:
    """Inverse-distance vote of the 7 nearest train vectors (zero distances take all weight).

    The fitted model is the preprocessor plus the encoded train vectors; both are saved and
    the predictions come from the reloaded copies.
    """
    from staylens.operators.neighbors import knn_join
    train = train_split(spark, source_dir).where(F.col(TARGET).isNotNull())
    base = model_path(spark, source_dir, "knn_classifier")
    models.ListingPreprocessor().fit(train).write().overwrite().save(f"{base}/preprocessor")
    prep = PipelineModel.load(f"{base}/preprocessor")
    vec = lambda df: prep.transform(df).withColumn("features", vector_to_array(models.FEATURES))
    vec(train).select(F.col(TARGET).alias("label"), "features").withColumn(
        "rid", F.monotonically_increasing_id()).write.mode("overwrite").parquet(f"{base}/vectors")
    refs = spark.read.parquet(f"{base}/vectors")
    test = vec(test_split(spark, source_dir)).withColumn("qid", F.monotonically_increasing_id()).checkpoint()
    nn = knn_join(test, refs, k, "qid", "rid").checkpoint()
    voted = nn.join(refs.select("rid", "label"), "rid")
    zero = voted.groupBy("qid").agg(F.count_if(F.col("distance") == 0).alias("__z"))
    w = voted.join(zero, "qid").withColumn(
        "w", F.when(F.col("__z") > 0, F.when(F.col("distance") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) / F.col("distance")))
    per = w.groupBy("qid").agg(
        *[F.sum(F.when(F.col("label") == c, F.col("w")).otherwise(0.0)).alias(f"__{i}")
          for i, c in enumerate(presets.RATING_CLASSES)], F.sum("w").alias("__t"))
    probs = [(F.col(f"__{i}") / F.col("__t")).alias(name) for i, name in
             enumerate(["p_high", "p_medium", "p_very_high"])]
    scored = test.select("qid", F.col(TARGET).alias("actual")).join(per.select("qid", *probs), "qid")
    arr = F.array("p_high", "p_medium", "p_very_high")
    names = F.array(*[F.lit(c) for c in presets.RATING_CLASSES])
    pred = F.element_at(names, F.array_position(arr, F.array_max(arr)).cast("int"))
    return scored.select("actual", pred.alias("predicted"), "p_high", "p_medium", "p_very_high")


MI_FEATURES = ["accommodates", "bathrooms", "host_response_rate", "bedrooms", "amenity_count", "price_per_bed",
               "listing_density", "price_relative_to_room_type", "log_price", "log_number_of_reviews"]


def mutual_information(spark: SparkSession, source_dir: str) -> DataFrame:
    """Model features ranked by mutual information with the rating class (top fifteen)."""
    from staylens.operators.selection import mutual_information as mi
    return mi(train_split(spark, source_dir), MI_FEATURES, TARGET, 3, presets.SEED, 15)
