"""Whole training jobs: prepare, fit, evaluate on held-out rows, save.

Every job validates the labelled sales, prepares them (:func:`prepare`),
fits its learner on Spark, scores the test rows with the fitted node-table
model, and writes under its output folder: the saved scoring pipeline, the
metric rows, the confusion matrix, ROC and precision-recall points, ranked
importances and the run's parameter and metric records.  It returns the
metric rows ``(metric, value)``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.functions.columns import CATEGORICAL, FEATURES, KEY, LABEL
from rareclass.operators import importance, learners, metrics, scoring
from rareclass.operators.trees import TreeParams
from rareclass.plans.pipeline import PreparedSet, ScoringPipeline, prepare, with_copies
from rareclass.session import run_dir
from rareclass.sources import tables
from rareclass.sources.validation import split_valid
from rareclass.sources.versioned import read_latest, write_version

METRICS = ["accuracy", "precision", "recall", "specificity", "f1"]
COUNTS = ["n_train_0", "n_train_1", "n_test_0", "n_test_1"]


def labelled_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated labelled sales: copies collapsed, bad labels quarantined."""
    clean, _ = split_valid(tables.tickets(spark, data_dir))
    return clean


def score_rows(model, rows: DataFrame, keep=(KEY, LABEL), threshold: float = 0.5) -> DataFrame:
    s = scoring.with_scores(rows, [model], list(keep)).withColumnRenamed(f"score_{model.name}", "score")
    return s.withColumn("prediction", scoring.label_from_score("score", threshold))


def metric_rows(spark: SparkSession, scored: DataFrame, counts: dict[str, int]) -> DataFrame:
    """``(metric, value)``: percent rates, AUC and the exact class counts."""
    m = metrics.binary_metrics(scored).collect()[0]
    auc = metrics.roc_auc(scored).collect()[0]["auc"]
    rows = [(k, float(m[k])) for k in METRICS] + [("auc", None if auc is None else float(auc))]
    rows += [(k, float(counts[k])) for k in COUNTS]
    return spark.createDataFrame(rows, "metric string, value double")


def _importances(fitted: learners.Fitted, spark: SparkSession, kind: str) -> DataFrame:
    nodes = fitted.model.to_frame(spark)
    if kind == "split_count":
        return importance.split_count_importance(nodes)
    if kind == "gain":
        return importance.gain_importance(nodes)
    weights = None
    if fitted.tree_weights:
        weights = spark.createDataFrame([(fitted.model.name, t, w) for t, w in fitted.tree_weights.items()],
                                        "model string, tree_id int, weight double")
    return importance.rank_features(importance.impurity_importance(nodes, weights))


def write_outputs(spark: SparkSession, out: str, prep: PreparedSet, fitted: learners.Fitted, scored: DataFrame,
                  metric_df: DataFrame, params: dict, run_id: str, importances=("impurity",),
                  curves=("roc", "pr"), extra: dict[str, DataFrame] | None = None) -> None:
    base = out.rstrip("/")
    ScoringPipeline(prep.vocab, prep.sizes, prep.scaler, [fitted.model]).save(f"{base}/pipeline")
    write_version(metric_df, f"{base}/metrics")
    write_version(metrics.confusion_matrix(scored), f"{base}/confusion_matrix")
    if "roc" in curves:
        write_version(metrics.roc_curve(scored), f"{base}/roc_curve")
    if "pr" in curves:
        write_version(metrics.pr_curve(scored), f"{base}/pr_curve")
    for kind in importances:
        write_version(_importances(fitted, spark, kind), f"{base}/importance_{kind}")
    for name, df in (extra or {}).items():
        write_version(df, f"{base}/{name}")
    record = spark.createDataFrame(
        [("param", k, float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None,
          None if isinstance(v, (int, float)) and not isinstance(v, bool) else str(v)) for k, v in params.items()],
        "kind string, name string, value_num double, value_text string")
    record = record.unionByName(metric_df.select(F.lit("metric").alias("kind"), F.col("metric").alias("name"),
                                                 F.col("value").alias("value_num"),
                                                 F.lit(None).cast("string").alias("value_text")))
    write_version(record, f"{base}/runs", {"run_id": run_id})


def run_job(spark: SparkSession, data_dir: str, name: str, fit: Callable[[DataFrame, PreparedSet], learners.Fitted],
            params: dict, out_dir: str | None = None, scaler: str = "standard", importances=("impurity",),
            curves=("roc", "pr"), train_test_accuracy: bool = False) -> DataFrame:
    out = out_dir or run_dir(spark, name)
    prep = prepare(labelled_clean(spark, data_dir), scaler=scaler)
    fitted = fit(prep.part("train"), prep)
    scored = score_rows(fitted.model, prep.part("test")).cache()
    metric_df = metric_rows(spark, scored, prep.counts)
    extra = {}
    if train_test_accuracy:
        # copies of a row have its score
        both = score_rows(fitted.model, prep.rows.where(F.col("split").isin("train", "test")), keep=(KEY, LABEL, "split", "_w"))
        extra["train_test_accuracy"] = metrics.accuracy_by(with_copies(both), "split")
    write_outputs(spark, out, prep, fitted, scored, metric_df, params, f"{name}", importances, curves, extra)
    result = read_latest(spark, f"{out.rstrip('/')}/metrics")
    prep.rows.unpersist()
    return result


def _nominal(prep: PreparedSet) -> dict[str, int]:
    return {c: prep.sizes[c] for c in CATEGORICAL}


def train_decision_tree(spark: SparkSession, data_dir: str, out_dir: str | None = None, criterion: str = "gini",
                        max_depth: int = 5, min_samples_leaf: int = 1, min_samples_split: int = 2,
                        min_impurity_decrease: float = 0.0, ccp_alpha: float = 0.0, seed: int = 42) -> DataFrame:
    """CART tree job (defaults: gini, depth 5, leaf 1, split 2, no pruning)."""
    p = TreeParams(criterion=criterion, max_depth=max_depth, min_samples_leaf=min_samples_leaf,
                   min_samples_split=min_samples_split, min_impurity_decrease=min_impurity_decrease, seed=seed)
    return run_job(spark, data_dir, "train_decision_tree",
                   lambda tr, prep: learners.prune(learners.decision_tree(tr, FEATURES, codes=prep.sizes, params=p),
                                                   ccp_alpha),
                   {"learner": "decision_tree", "criterion": criterion, "max_depth": max_depth, "ccp_alpha": ccp_alpha,
                    "min_samples_leaf": min_samples_leaf, "min_samples_split": min_samples_split,
                    "min_impurity_decrease": min_impurity_decrease, "seed": seed}, out_dir)


def train_random_forest(spark: SparkSession, data_dir: str, out_dir: str | None = None, n_estimators: int = 10,
                        max_depth: int = 5, max_samples: float = 0.5, seed: int = 42) -> DataFrame:
    """Random forest job: bootstrap halves, floor(sqrt(p)) features per split."""
    p = TreeParams(max_depth=max_depth, seed=seed)
    return run_job(spark, data_dir, "train_random_forest",
                   lambda tr, prep: learners.random_forest(tr, FEATURES, codes=prep.sizes, n_estimators=n_estimators,
                                                           max_samples=max_samples, params=p),
                   {"learner": "random_forest", "n_estimators": n_estimators, "max_depth": max_depth,
                    "max_samples": max_samples, "seed": seed}, out_dir)


def train_extra_trees(spark: SparkSession, data_dir: str, out_dir: str | None = None, n_estimators: int = 10,
                      max_depth: int = 5, seed: int = 42) -> DataFrame:
    """Extremely randomized trees job on all training rows."""
    p = TreeParams(max_depth=max_depth, seed=seed)
    return run_job(spark, data_dir, "train_extra_trees",
                   lambda tr, prep: learners.extra_trees(tr, FEATURES, codes=prep.sizes, n_estimators=n_estimators, params=p),
                   {"learner": "extra_trees", "n_estimators": n_estimators, "max_depth": max_depth, "seed": seed},
                   out_dir)


def train_adaboost(spark: SparkSession, data_dir: str, out_dir: str | None = None, n_estimators: int = 10_000,
                   learning_rate: float = 1.0) -> DataFrame:
    """AdaBoost (SAMME) over decision stumps.

    Every round reads the data once for its stump and once for its error, so
    the number of rounds is the cost.  It stops early once a stump is no
    better than chance."""
    return run_job(spark, data_dir, "train_adaboost",
                   lambda tr, prep: learners.adaboost(tr, FEATURES, codes=prep.sizes, n_estimators=n_estimators,
                                                      learning_rate=learning_rate),
                   {"learner": "adaboost", "n_estimators": n_estimators, "learning_rate": learning_rate}, out_dir)


def train_gradient_boosting(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            n_estimators: int = 100, learning_rate: float = 1.0, subsample: float = 0.7,
                            max_depth: int = 5, seed: int = 42) -> DataFrame:
    """Log-loss gradient boosting job; each tree costs one pass per level."""
    p = TreeParams(max_depth=max_depth, seed=seed)
    return run_job(spark, data_dir, "train_gradient_boosting",
                   lambda tr, prep: learners.gradient_boosting(tr, FEATURES, codes=prep.sizes, n_estimators=n_estimators,
                                                               learning_rate=learning_rate, subsample=subsample,
                                                               params=p),
                   {"learner": "gradient_boosting", "n_estimators": n_estimators, "learning_rate": learning_rate,
                    "subsample": subsample, "max_depth": max_depth, "seed": seed}, out_dir)


def train_second_order_boosting(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                n_estimators: int = 10, eta: float = 0.3, max_depth: int = 6) -> DataFrame:
    """Second-order boosting job with category-set splits."""
    return run_job(spark, data_dir, "train_second_order_boosting",
                   lambda tr, prep: learners.second_order_boosting(tr, FEATURES, codes=prep.sizes, n_estimators=n_estimators, eta=eta,
                                                                   max_depth=max_depth, nominal=_nominal(prep)),
                   {"learner": "second_order_boosting", "n_estimators": n_estimators, "eta": eta,
                    "max_depth": max_depth}, out_dir, importances=("gain", "split_count"),
                   train_test_accuracy=True)


def train_leafwise_boosting(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            num_iterations: int = 100, learning_rate: float = 0.1, num_leaves: int = 100) -> DataFrame:
    """Leaf-wise boosting job with gradient-based one-side sampling;
    each iteration costs a sampling pass and a few passes of leaf splits."""
    return run_job(spark, data_dir, "train_leafwise_boosting",
                   lambda tr, prep: learners.leafwise_boosting(tr, FEATURES, codes=prep.sizes, num_iterations=num_iterations,
                                                               learning_rate=learning_rate, num_leaves=num_leaves,
                                                               nominal=_nominal(prep)),
                   {"learner": "leafwise_boosting", "num_iterations": num_iterations,
                    "learning_rate": learning_rate, "num_leaves": num_leaves}, out_dir, scaler="maxabs",
                   importances=("split_count",), curves=("roc",), train_test_accuracy=True)


def prepare_training_set(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Model-ready rows: 70/30 split, encoding and scaling fitted on train,
    train fraud rows oversampled; the rows, the vocabulary and the scaler
    statistics are written, and the rows are returned read back."""
    out = (out_dir or run_dir(spark, "prepare_training_set")).rstrip("/")
    prep = prepare(labelled_clean(spark, data_dir))
    rows = with_copies(prep.rows)
    from rareclass.functions.columns import NUMERIC
    rows = rows.select(KEY, "copy_id", "split", LABEL, *CATEGORICAL, *NUMERIC)
    write_version(rows, f"{out}/rows")
    write_version(prep.vocab, f"{out}/vocabulary")
    write_version(spark.createDataFrame(prep.scaler.to_rows(), "kind string, feature string, center double, "
                                                               "scale double"), f"{out}/scaler")
    return read_latest(spark, f"{out}/rows")


def save_load_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fits the default tree pipeline on labelled sales, saves it, loads it
    back and scores every labelled row from its raw columns with both."""
    out = (out_dir or run_dir(spark, "save_load_model")).rstrip("/")
    lab = labelled_clean(spark, data_dir).persist()
    prep = prepare(lab)
    fitted = learners.decision_tree(prep.part("train"), FEATURES, codes=prep.sizes)
    pipe = ScoringPipeline(prep.vocab, prep.sizes, prep.scaler, [fitted.model])
    pipe.save(f"{out}/pipeline")
    loaded = ScoringPipeline.load(spark, f"{out}/pipeline")
    name = fitted.model.name
    a = pipe.transform(lab).withColumnRenamed(f"score_{name}", "score_fitted")
    raw = lab.select(*reversed(lab.columns))
    b = loaded.transform(raw).withColumnRenamed(f"score_{name}", "score_loaded")
    return a.join(b, KEY).select(KEY, "score_fitted", "score_loaded",
                                 scoring.label_from_score("score_loaded").alias("prediction"))
