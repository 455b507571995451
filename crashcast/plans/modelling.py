"""Modelling: feature table, seeded split, classifiers, tuning and held-out metrics.

The modelling rows are the feature table of the accident records without rows
missing a model input.  Sides come from a key hash of the record ID, so all
copies of a record fall on one side.  Feature stages are fitted on training
rows only.  Training rows are laid out deterministically and persisted while
the models are fitted, then released.  All models score the test rows in one
pass and one aggregation counts every model's confusion cells.
"""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcast.functions.hashing import DEFAULT_SEED
from crashcast.functions.missing import all_present
from crashcast.functions.timestamps import parse_timestamp
from crashcast.operators import features as feat
from crashcast.operators import metrics
from crashcast.operators import models as mdl
from crashcast.operators.cleaning import feature_table, model_input_present
from crashcast.operators.sampling import fold_of, rebalance, split_side
from crashcast.schema import MODEL_INPUT_COLUMNS
from crashcast.sources.workspace import stored

SINGLE_MODELS = ("logistic_regression", "linear_svm", "random_forest")
MIN_TUNING_PARTITIONS = 2


def modelling_rows(accidents: DataFrame, vocabulary: DataFrame, complete_only: bool = False,
                   keep=("ID",)) -> DataFrame:
    """The feature table without rows missing a model input.

    With ``complete_only`` only records with a value in every source column are used.
    """
    source = accidents.where(all_present(accidents)) if complete_only else accidents
    table = feature_table(source, vocabulary, keep)
    return table.where(model_input_present(table))


def with_side(df: DataFrame, key: str = "ID", side_col: str = "side", seed: int = DEFAULT_SEED) -> DataFrame:
    """Add the train/test side of each record, drawn from the hash of its key."""
    return df.withColumn(side_col, split_side(key, 0.8, seed))


def estimators(names=SINGLE_MODELS, seed: int = DEFAULT_SEED) -> dict:
    """The three classifiers of the study, by name."""
    made = {"logistic_regression": mdl.logistic_regression(), "linear_svm": mdl.linear_svm(),
            "random_forest": mdl.random_forest(num_trees=100, max_depth=5, seed=seed)}
    return {n: made[n] for n in names}


def fit_on_features(train: DataFrame, chosen: dict, key: str = "ID", distinct: bool = False) -> tuple[PipelineModel, dict]:
    """Fit the feature stages once on ``train``, then each estimator on the scaled rows.

    The rows are laid out by key before anything is fitted, so the fitted
    deviations and models do not depend on how the input happened to be split.
    That takes one shuffle less when no two rows are equal (``distinct``).
    """
    rows = train.count()
    laid_out = mdl.persisted(mdl.stable_layout(train, key, mdl.layout_partitions(train, rows), distinct))
    try:
        stages = feat.fit_feature_stages(laid_out)
        scaled = mdl.persisted(stages.transform(laid_out).select(mdl.LABEL, mdl.FEATURES))
        try:
            have = scaled.rdd.getNumPartitions()

            def fit(item):
                name, est = item
                parts = mdl.partitions_for(est, rows)
                data = scaled.coalesce(parts) if parts is not None and parts < have else scaled
                return name, est.fit(data)

            # The estimators are independent, so their fitting jobs are submitted side by side.
            with ThreadPoolExecutor(max_workers=max(1, len(chosen))) as pool:
                fitted = dict(pool.map(fit, chosen.items()))
        finally:
            scaled.unpersist()
    finally:
        laid_out.unpersist()
    return stages, fitted


def predictions_of(stages: PipelineModel | None, fitted: dict, rows: DataFrame, keep=("ID", "Severity_Binary")) \
        -> DataFrame:
    """Rows with one ``pred_<model>`` column per model, from one pass over ``rows``."""
    scored = stages.transform(rows) if stages is not None else rows
    kept = list(keep)
    for name, model in fitted.items():
        scored = model.transform(scored).withColumnRenamed("prediction", f"pred_{name}") \
            .drop("rawPrediction", "probability")
        kept.append(f"pred_{name}")
    return scored.select(*kept)


def metrics_per_model(predicted: DataFrame, names, label: str = "Severity_Binary", by=()) -> DataFrame:
    """One row per model, for each value of the columns ``by``: the four cells and the four rounded ratios."""
    counted = predicted.groupBy(*by).agg(
        *[c for name in names for c in metrics.confusion_cells(label, f"pred_{name}", f"{name}__")])
    entries = [F.struct(F.lit(name).alias("model"), *[F.col(f"{name}__{c}").alias(c) for c in metrics.CELLS])
               for name in names]
    cells = counted.select(*by, F.explode(F.array(*entries)).alias("e")).select(*by, "e.*")
    return cells.select("*", *metrics.ratios())


def held_out_predictions(rows: DataFrame, names=SINGLE_MODELS, key: str = "ID", seed: int = DEFAULT_SEED) -> DataFrame:
    """The test side with one ``pred_<model>`` column for each of the named classifiers, trained on the train side."""
    sided = with_side(rows, key, seed=seed)
    train, test = sided.where(F.col("side") == "train"), sided.where(F.col("side") == "test")
    stages, fitted = fit_on_features(train, estimators(names, seed), key)
    return predictions_of(stages, fitted, test)


def compare_models(rows: DataFrame, names=SINGLE_MODELS, key: str = "ID", seed: int = DEFAULT_SEED) -> DataFrame:
    """Train the named classifiers on the train side and report held-out metrics per model."""
    return metrics_per_model(held_out_predictions(rows, names, key, seed), list(names))


def later_month_metrics(accidents: DataFrame, vocabulary: DataFrame, cutoff: str = "2023-01-01 00:00:00",
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """Train on accidents that start before ``cutoff``; metrics per calendar month from then on, and model.

    Group numbering and scaling come from the earlier accidents as well.
    """
    rows = modelling_rows(accidents, vocabulary, keep=("ID", parse_timestamp("Start_Time").alias("start")))
    early = F.col("start") < F.lit(cutoff).cast("timestamp_ntz")
    stages, fitted = fit_on_features(rows.where(early).drop("start"), estimators(seed=seed))
    later = rows.where(~early).withColumn("month", F.trunc("start", "month"))
    found = metrics_per_model(predictions_of(stages, fitted, later, keep=("month", "Severity_Binary")),
                              SINGLE_MODELS, by=("month",))
    severe = F.col("tp") + F.col("fn")
    return found.select("month", "model", (severe + F.col("fp") + F.col("tn")).alias("n"), severe.alias("severe"),
                        *found.columns[2:])


def split_leak_effect(accidents: DataFrame, vocabulary: DataFrame, num_trees: int = 100, max_depth: int = 20,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """A deep forest on the rebalanced table, split row by row and split by record.

    Split by row, copies of a severe accident reach both sides, so that the forest is tested on
    accidents it has seen.  ``leaked_test_rows`` counts these.
    """
    complete = accidents.where(all_present(accidents)).select(*MODEL_INPUT_COLUMNS)
    balanced, _ = rebalance(complete, seed=seed)
    rows = stored(modelling_rows(balanced, vocabulary, keep=("ID", "row_id")), "balanced-features")
    result = None
    for name, key in (("by_row", "row_id"), ("by_record", "ID")):
        sided = with_side(rows, key, seed=seed)
        train, test = sided.where(F.col("side") == "train"), sided.where(F.col("side") == "test")
        laid_out = mdl.persisted(mdl.stable_layout(train, "row_id", distinct=True))
        try:
            forest = mdl.DeepForest(feat.fit_feature_stages(laid_out), laid_out, num_trees, max_depth, seed)
            predicted = predictions_of(None, {"forest": forest}, test, keep=(mdl.LABEL,))
        finally:
            laid_out.unpersist()
        per_id = sided.groupBy("ID").agg(F.count_if(F.col("side") == "train").alias("train"),
                                         F.count_if(F.col("side") == "test").alias("test"))
        size = per_id.agg(F.sum("train").alias("train_rows"), F.sum("test").alias("test_rows"),
                          F.sum(F.when(F.col("train") > 0, F.col("test")).otherwise(0)).alias("leaked_test_rows")).first()
        found = metrics_per_model(predicted, ["forest"]).drop("model")
        one = found.select(F.lit(name).alias("split"), *[F.lit(v).cast("long").alias(c) for c, v in size.asDict().items()],
                           *found.columns)
        result = one if result is None else result.union(one)
    return result


@dataclass
class TunedForest:
    grid: mdl.GridResult
    model: PipelineModel | mdl.DeepForest


def tune_forest(train: DataFrame, trees=mdl.TREES_GRID, depths=mdl.DEPTH_GRID, key: str = "ID",
                seed: int = DEFAULT_SEED, parallelism: int | None = None) -> TunedForest:
    """Three-fold cross-validation (folds by key) of the forest over trees x depths.

    The training rows are laid out in at least ``MIN_TUNING_PARTITIONS``
    partitions (a fixed floor, so the layout never depends on the machine), and
    by default every grid point of a fold in a shallow grid is fitted at once.
    """
    rf = mdl.random_forest(seed=seed)
    maps = mdl.forest_grid(rf, trees, depths)
    with_fold = train.withColumn("fold", fold_of(key, 3, seed))
    parts = max(mdl.layout_partitions(with_fold), MIN_TUNING_PARTITIONS)
    folded = mdl.persisted(mdl.stable_layout(with_fold, key, parts))
    if parallelism is None:
        parallelism = len(maps)
    try:
        result = mdl.cross_validate(folded, feat.feature_stages(), rf, maps, "fold", parallelism=parallelism)
    finally:
        folded.unpersist()
    return TunedForest(result, result.model)


def grid_table(spark, tuned: TunedForest) -> DataFrame:
    """One row per grid point: num_trees, max_depth, mean_auc and the best flag."""
    g = tuned.grid
    data = [(t, d, auc, i == g.best_index) for i, ((t, d), auc) in enumerate(zip(g.points, g.mean_auc))]
    return spark.createDataFrame(data, "num_trees int, max_depth int, mean_auc double, best boolean")


def tuned_metrics(tuned: TunedForest, test: DataFrame) -> DataFrame:
    """The tuned forest's row of metrics on ``test``."""
    predicted = predictions_of(None, {"random_forest_cv": tuned.model}, test, keep=(mdl.LABEL,))
    return metrics_per_model(predicted, ["random_forest_cv"])


def tuned_forest_metrics(rows: DataFrame, trees=mdl.TREES_GRID, depths=mdl.DEPTH_GRID, key: str = "ID",
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """Winner of the tuning grid (refitted on all training rows) and its held-out metrics."""
    sided = stored(with_side(rows, key, seed=seed), "modelling-rows")
    train, test = sided.where(F.col("side") == "train"), sided.where(F.col("side") == "test")
    tuned = tune_forest(train, trees, depths, key, seed)
    t, d = tuned.grid.points[tuned.grid.best_index]
    held_out = tuned_metrics(tuned, test)
    return held_out.select(F.lit(t).cast("int").alias("num_trees"), F.lit(d).cast("int").alias("max_depth"),
                           *[c for c in held_out.columns if c != "model"])


def study_metrics(rows: DataFrame, trees=mdl.TREES_GRID, depths=mdl.DEPTH_GRID, key: str = "ID",
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """Logistic regression, linear SVM, random forest and the tuned forest on one split."""
    sided = stored(with_side(rows, key, seed=seed), "modelling-rows")
    train, test = sided.where(F.col("side") == "train"), sided.where(F.col("side") == "test")
    stages, fitted = fit_on_features(train, estimators(SINGLE_MODELS, seed), key)
    tuned = tune_forest(train, trees, depths, key, seed)
    single = metrics_per_model(predictions_of(stages, fitted, test), list(SINGLE_MODELS))
    return single.unionByName(tuned_metrics(tuned, test))


def entry_metrics(accidents: DataFrame, vocabulary: DataFrame, key: str = "ID",
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """Logistic regression on complete records; one row of held-out cells and ratios."""
    rows = modelling_rows(accidents, vocabulary, complete_only=True)
    m = compare_models(rows, ("logistic_regression",), key, seed)
    return m.drop("model")
