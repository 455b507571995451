"""Keeping a severity model fit for use: calibrated probabilities, metric ranges, retraining, and what it can't explain.

The query functions take ``(spark, tables_dir)``.  Models are saved in the shared folder together with
everything they need to score raw features, and the saved copy is the one that scores.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcast.functions.hashing import DEFAULT_SEED, unit_interval
from crashcast.functions.labels import NEGATIVE_SEVERITIES, POSITIVE_SEVERITIES
from crashcast.operators import metrics
from crashcast.operators import models as mdl
from crashcast.operators.cleaning import feature_table, model_input_present
from crashcast.operators.intervals import metric_intervals
from crashcast.operators.sampling import SPLIT_RESOLUTION, rebalance, split_side
from crashcast.operators.sizing import spread_by_key
from crashcast.plans import modelling
from crashcast.schema import MODEL_INPUT_COLUMNS
from crashcast.sources import export_lines, tables, workspace

CALIBRATED = "calibrated"


def _known_severity(records: DataFrame) -> DataFrame:
    return records.where(F.col("Severity").isin(*NEGATIVE_SEVERITIES, *POSITIVE_SEVERITIES))


def model_metric_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """95% ranges of the three classifiers' held-out metrics, and how surely each one is the best."""
    rows = modelling.modelling_rows(tables.accidents(spark, tables_dir), tables.weather_groups(spark, tables_dir))
    return metric_intervals(modelling.held_out_predictions(rows), modelling.SINGLE_MODELS)


# ---------------------------------------------------------------- calibration

def calibration_side(key="ID", share: float = 0.25, seed: int = DEFAULT_SEED) -> Column:
    """'test' as in the usual split; of the other records a ``share`` is 'calibrate' and the rest 'train'."""
    drawn = unit_interval("calibrate", key, seed, SPLIT_RESOLUTION) < F.lit(int(round(share * SPLIT_RESOLUTION)))
    return F.when(split_side(key, seed=seed) == "test", "test").when(drawn, "calibrate").otherwise("train")


def calibrated_model(train: DataFrame, calibrate: DataFrame, key: str = "ID") -> PipelineModel:
    """A logistic model of ``train`` whose column ``calibrated`` follows the true shares seen in ``calibrate``.

    The rising step function with the least squared error maps scores to shares; it is linear between
    neighbouring scores of ``calibrate`` and constant beyond them.
    """
    stages, fitted = modelling.fit_on_features(train, {"lr": mdl.logistic_regression()}, key)
    scoring = PipelineModel(stages=[*stages.stages, fitted["lr"]])
    rising = IsotonicRegression(featuresCol="probability", featureIndex=1, labelCol=mdl.LABEL, predictionCol=CALIBRATED)
    return PipelineModel(stages=[*scoring.stages, rising.fit(scoring.transform(calibrate).select("probability", mdl.LABEL))])


def calibrated_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of a model trained on rebalanced records, and the probabilities they stand for, on all other records."""
    accidents, vocabulary = tables.accidents(spark, tables_dir), tables.weather_groups(spark, tables_dir)
    sided = _known_severity(accidents.select(*MODEL_INPUT_COLUMNS)).withColumn("side", calibration_side())
    rest = feature_table(sided.where("side != 'train'"), vocabulary, keep=("ID", "side"))
    rest = rest.where(model_input_present(rest))

    learning = feature_table(sided.where("side = 'train'"), vocabulary, keep=("ID", "Severity"))
    balanced, _ = rebalance(learning.where(model_input_present(learning)))
    folder = workspace.new_folder(spark, "calibrated-model")
    calibrated_model(balanced, rest.where("side = 'calibrate'"), key="row_id").write().save(folder)
    return PipelineModel.load(folder).transform(rest).select(
        "ID", "side", mdl.LABEL, mdl.class1_probability().alias("score"), F.col(CALIBRATED).alias("probability"))


# ---------------------------------------------------------------- what the model can't explain

def excess_severity(records: DataFrame, vocabulary: DataFrame, by=("State", "City")) -> DataFrame:
    """Severe accidents per place, next to how many a model of weather, distance and duration expects.

    ``excess`` is the difference in standard deviations of the expected number.  Copies of a record count once.
    """
    rows = modelling.modelling_rows(_known_severity(records), vocabulary, keep=("ID", *by)).distinct()
    stages, fitted = modelling.fit_on_features(rows, {"lr": mdl.logistic_regression()})
    scored = fitted["lr"].transform(stages.transform(rows)).select(*by, mdl.LABEL, mdl.class1_probability().alias("p"))
    found = scored.groupBy(*by).agg(F.count(F.lit(1)).alias("records"), F.sum(mdl.LABEL).cast("long").alias("severe"),
                                    F.sum("p").alias("expected"), F.sum(F.col("p") * (1 - F.col("p"))).alias("variance"))
    excess = F.when(F.col("variance") > 0, (F.col("severe") - F.col("expected")) / F.sqrt("variance")).otherwise(0.0)
    return found.select(*by, "records", "severe", "expected", excess.alias("excess"))


def severity_beyond_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Towns with their severe accidents and those that weather, distance and duration explain."""
    return excess_severity(tables.accidents(spark, tables_dir), tables.weather_groups(spark, tables_dir))


# ---------------------------------------------------------------- retraining

def retrained(old: DataFrame, new: DataFrame, folder: str) -> DataFrame:
    """Fit a model on ``old`` rows and one on ``new`` ones as well; save the better one and compare both on unseen new records.

    Both tables are modelling rows, one for each record.  The candidate must beat the current model's AUC to replace it.
    """
    spark = old.sparkSession
    old = workspace.stored(old, "old-records")
    new = workspace.stored(new.withColumn("side", split_side("ID")), "new-records")
    test = new.where("side = 'test'")
    result, aucs, fitted = None, {}, {}
    for name, train in (("current", old), ("candidate", old.unionByName(new.where("side = 'train'").drop("side")))):
        stages, models = modelling.fit_on_features(train, {"lr": mdl.logistic_regression()}, distinct=True)
        fitted[name] = PipelineModel(stages=[*stages.stages, models["lr"]])
        scored = fitted[name].transform(test).select(F.col(mdl.LABEL).alias("label"), mdl.class1_probability().alias("score"))
        scored = scored.withColumn("prediction", (F.col("score") > 0.5).cast("int"))
        aucs[name] = metrics.roc_auc(scored).first()["auc"]
        one = metrics.classification_metrics(scored).select(
            F.lit(name).alias("model"), F.lit(train.count()).cast("long").alias("train_rows"), F.col("n").alias("test_rows"), *metrics.CELLS,
            F.lit(aucs[name]).cast("double").alias("auc"))
        result = one if result is None else result.union(one)
    kept = "candidate" if None not in aucs.values() and aucs["candidate"] > aucs["current"] else "current"
    fitted[kept].write().save(folder)
    return result.withColumn("kept", F.col("model") == kept)


def retrain_with_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retrain with newly exported accidents; the better model is saved, and lines with a wrong field count are set aside.

    Of export lines that share an ID the last one counts, and it replaces the accident of that ID.
    """
    vocabulary = tables.weather_groups(spark, tables_dir)
    folder = workspace.new_folder(spark, "retrained")
    records, broken = export_lines.ingest(tables.export_lines(spark, tables_dir))
    broken.write.parquet(f"{folder}/quarantine")
    columns = MODEL_INPUT_COLUMNS[1:]
    newest = (records.where("ID is not null").groupBy("ID").agg(F.max(F.struct("line_id", *columns)).alias("last"))
              .select("ID", *(f"last.{c}" for c in columns)))
    known = spread_by_key(tables.accidents(spark, tables_dir).select(*MODEL_INPUT_COLUMNS), "ID").distinct()
    known = known.join(newest.select("ID"), "ID", "left_anti")
    old, new = (modelling.modelling_rows(_known_severity(rows), vocabulary) for rows in (known, newest))
    return retrained(old, new, f"{folder}/model")
