"""Model training and scoring reports over the accident tables, ``(spark, tables_dir)``."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashcast.functions.missing import all_present
from crashcast.functions.timestamps import duration_minutes
from crashcast.functions.hashing import DEFAULT_SEED
from crashcast.operators import profiling
from crashcast.operators import models as mdl
from crashcast.operators.cleaning import feature_table
from crashcast.operators.models import score_records
from crashcast.operators.sampling import split_then_rebalance
from crashcast.plans import modelling, preparation
from crashcast.plans.modelling import modelling_rows, with_side
from crashcast.schema import ACCIDENT_SCHEMA, FEATURE_MEASURES, MODEL_INPUT_COLUMNS, RAW_FEATURE_MEASURES
from crashcast.sources import csv_files, export_lines, tables, workspace


def _rows(spark, tables_dir, complete_only=False):
    return modelling_rows(tables.accidents(spark, tables_dir), tables.weather_groups(spark, tables_dir),
                          complete_only)


def entry_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression on complete records: one row of held-out cells and ratios."""
    return modelling.entry_metrics(tables.accidents(spark, tables_dir), tables.weather_groups(spark, tables_dir))


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression, linear SVM and a 100-tree forest on one split; metrics per model."""
    return modelling.compare_models(_rows(spark, tables_dir))


def tuned_forest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated forest over trees {50, 100, 200} x depth {5, 10, 20}; held-out metrics."""
    return modelling.tuned_forest_metrics(_rows(spark, tables_dir))


def grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean three-fold validation AUC of every grid point, best flagged."""
    rows = with_side(_rows(spark, tables_dir))
    tuned = modelling.tune_forest(rows.where(F.col("side") == "train").drop("side"))
    return modelling.grid_table(spark, tuned)


@dataclass
class Study:
    """The modelling study: the profiles it reports first, then held-out metrics per model."""
    label_counts: DataFrame
    weather_values: DataFrame
    metrics: DataFrame


def severity_study(records: DataFrame, vocabulary: DataFrame) -> Study:
    """Label balance and weather vocabulary of the records, then three classifiers and the
    tuned forest on one split of their modelling rows (feature stages fitted on train only)."""
    return Study(label_counts=profiling.label_balance(records.select("Severity")),
                 weather_values=profiling.distinct_values(records, "Weather_Condition"),
                 metrics=modelling.study_metrics(modelling_rows(records, vocabulary)))


def study_from_records(spark: SparkSession, records: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Held-out metrics per model of the study over ``records``; its two profiles are written to the shared folder."""
    study = severity_study(records, vocabulary)
    folder = workspace.new_folder(spark, "severity-study")
    study.label_counts.write.parquet(f"{folder}/label_counts")
    study.weather_values.write.parquet(f"{folder}/weather_values")
    return study.metrics


def logistic_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic model fitted on every row with model inputs; each row's fitted probability."""
    rows = _rows(spark, tables_dir)
    stages, fitted = modelling.fit_on_features(rows, {"lr": mdl.logistic_regression()})
    out = fitted["lr"].transform(stages.transform(rows))
    return out.select("ID", "Severity_Binary", mdl.class1_probability().alias("probability"),
                      F.col("prediction").cast("double"))


def _slot_names(stages: PipelineModel) -> list[str]:
    """Names of the feature vector's slots; weather slots as ``Weather=<group>``."""
    return [*FEATURE_MEASURES, *(f"Weather={g}" for g in stages.stages[0].labels), "Duration_Minutes"]


def logistic_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and per-slot coefficients of the logistic model fitted on all rows with inputs.

    Columns: term (slot name; weather slots as ``Weather=<group>``), slot (-1 for
    the intercept) and coefficient.  Weather slots sum to a constant, so their
    coefficients are not unique; the fitted probabilities are.
    """
    rows = _rows(spark, tables_dir)
    stages, fitted = modelling.fit_on_features(rows, {"lr": mdl.logistic_regression()})
    names = _slot_names(stages)
    lr = fitted["lr"]
    coefs = lr.coefficients.toArray().tolist()
    data = [("intercept", -1, float(lr.intercept))] + [(names[i], i, float(c)) for i, c in enumerate(coefs)]
    return spark.createDataFrame(data, "term string, slot int, coefficient double")


def _train_test(spark, tables_dir):
    rows = with_side(_rows(spark, tables_dir))
    return rows.where(F.col("side") == "train"), rows.where(F.col("side") == "test")


def svm_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hinge-loss linear classifier fitted on train; margin and prediction of each test row."""
    train, test = _train_test(spark, tables_dir)
    stages, fitted = modelling.fit_on_features(train, {"svm": mdl.linear_svm()})
    out = fitted["svm"].transform(stages.transform(test))
    margin = mdl.class1_probability("rawPrediction")
    return out.select("ID", "side", "Severity_Binary", margin.alias("margin"), F.col("prediction").cast("double"))


def forest_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """100-tree forest of depth 5 fitted on train; class-1 vote share and prediction per test row."""
    train, test = _train_test(spark, tables_dir)
    stages, fitted = modelling.fit_on_features(train, {"rf": mdl.random_forest(num_trees=100, max_depth=5)})
    out = fitted["rf"].transform(stages.transform(test))
    return out.select("ID", "Severity_Binary", mdl.class1_probability().alias("probability"),
                      F.col("prediction").cast("double"))


def forest_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the forest of :func:`forest_predictions` relies on each of its nine inputs, most important first.

    An input's importance is its share of the forest's decrease in Gini impurity; weather counts as one input.
    """
    train, _ = _train_test(spark, tables_dir)
    stages, fitted = modelling.fit_on_features(train, {"rf": mdl.random_forest(num_trees=100, max_depth=5)})
    share = dict.fromkeys((*FEATURE_MEASURES, "Weather", "Duration_Minutes"), 0.0)
    for slot, value in zip(_slot_names(stages), fitted["rf"].featureImportances.toArray()):
        share[slot.split("=")[0]] += float(value)
    ranked = sorted(share.items(), key=lambda item: (-item[1], item[0]))
    return spark.createDataFrame([(name, value, rank) for rank, (name, value) in enumerate(ranked, 1)],
                                 "feature string, importance double, rank int")


def test_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression fitted on train; ID, label and prediction of every test row."""
    train, test = _train_test(spark, tables_dir)
    stages, fitted = modelling.fit_on_features(train, {"lr": mdl.logistic_regression()})
    return mdl.score_pairs(fitted["lr"], stages.transform(test), keep=("ID",))


def logistic_pipeline(train: DataFrame) -> PipelineModel:
    """Feature stages and logistic model fitted on ``train``, as one model that can be saved."""
    stages, fitted = modelling.fit_on_features(train, {"lr": mdl.logistic_regression()})
    return PipelineModel(stages=[*stages.stages, fitted["lr"]])


def fit_scoring_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The logistic pipeline of the train side."""
    return logistic_pipeline(_train_test(spark, tables_dir)[0])


def new_export_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity scores of newly exported records, by a logistic model of all accidents with every input.

    The model is saved in a shared folder and loaded again to score.  Lines with a wrong
    field count are set aside next to it.  Scores are null where an input is missing.
    """
    vocabulary = tables.weather_groups(spark, tables_dir)
    folder = workspace.new_folder(spark, "export-scores")
    logistic_pipeline(_rows(spark, tables_dir)).write().save(f"{folder}/model")
    records, broken = export_lines.ingest(tables.export_lines(spark, tables_dir))
    broken.write.parquet(f"{folder}/quarantine")
    return score_records(PipelineModel.load(f"{folder}/model"), records, vocabulary, keep=("line_id", "ID"))


def later_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three classifiers trained on accidents before 2023, measured on each later month."""
    return modelling.later_month_metrics(tables.accidents(spark, tables_dir), tables.weather_groups(spark, tables_dir))


def split_leak_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far rebalancing before a row-wise split flatters a deep forest, next to a split by record."""
    return modelling.split_leak_effect(tables.accidents(spark, tables_dir), tables.weather_groups(spark, tables_dir))


def batch_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accident row scored by a logistic model fitted on the train side; null where an input is missing."""
    model = fit_scoring_model(spark, tables_dir)
    return score_records(model, tables.accidents(spark, tables_dir), tables.weather_groups(spark, tables_dir))


def true_mix_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classifiers trained on a rebalanced train side, measured on test rows with the true mix.

    Rows with every model input are split by ID; only the train side is
    rebalanced by oversampling severe rows, so test rows keep the real class mix.
    Features are derived once, before rebalancing repeats rows, and each step reads what the last one stored.
    """
    a = tables.accidents(spark, tables_dir)
    vocab = tables.weather_groups(spark, tables_dir)
    features = workspace.stored(feature_table(_records_with_inputs(a), vocab, keep=("ID", "Severity")), "features")
    sided = workspace.stored(split_then_rebalance(features).drop("Severity"), "rebalanced-features")
    train = sided.where(F.col("side") == "train")
    test = sided.where(F.col("side") == "test")
    stages, fitted = modelling.fit_on_features(train, modelling.estimators(), key="row_id", distinct=True)
    return modelling.metrics_per_model(modelling.predictions_of(stages, fitted, test), list(modelling.SINGLE_MODELS))


def _records_with_inputs(accidents: DataFrame) -> DataFrame:
    """Model inputs of the accident rows whose measures and duration are present."""
    ok = all_present(accidents, RAW_FEATURE_MEASURES) & duration_minutes().isNotNull()
    return accidents.where(ok).select(*MODEL_INPUT_COLUMNS)


SAMPLE_SCHEMA = T.StructType(ACCIDENT_SCHEMA.fields + [T.StructField("row_id", T.StringType())])


def sample_folder(spark: SparkSession, accidents: DataFrame, n: int) -> str:
    """The shared folder of the sample of ``n`` rows of just these records, from one scan of them."""
    row = accidents.agg(F.count(F.lit(1)).alias("rows"),
                        F.sum(F.xxhash64(*accidents.columns).cast("decimal(38,0)")).alias("content")).first()
    name = f"{row['rows']}-{row['content'] or 0}-{n}-{DEFAULT_SEED}"
    return f"{workspace.shared_root(spark)}/crashcast/prepared-samples/{name}"


def prepared_study(spark: SparkSession, accidents: DataFrame, vocabulary: DataFrame, folder: str,
                   n: int = preparation.DEFAULT_SAMPLE_ROWS) -> DataFrame:
    """Preparation then modelling as one job, restartable from the written sample.

    When ``folder`` already holds a finished sample it is read instead of
    being drawn again.  The sample is split by source ID, so copies of one
    record never fall on both sides.
    """
    path = workspace.committed_attempt(spark, folder)
    if path is None:
        path = workspace.new_attempt(folder)
        preparation.balanced_sample(accidents, n, path)
    sample = csv_files.read_csv(spark, path, schema=SAMPLE_SCHEMA, multi_line=True)
    return modelling.study_metrics(modelling_rows(sample, vocabulary))


def raw_to_severity_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preparation then the modelling study, from raw records to metrics per model, via a written CSV sample.

    A second run over the same records goes on from the first one's sample.
    """
    accidents = tables.accidents(spark, tables_dir)
    folder = sample_folder(spark, accidents, preparation.DEFAULT_SAMPLE_ROWS)
    return prepared_study(spark, accidents, tables.weather_groups(spark, tables_dir), folder)
