"""Jobs that score sales with the fitted node-table models and evaluate them.

Scores are column expressions of the models (see
:mod:`rareclass.operators.scoring`), so scoring fuses with the scan; every
metric is then one aggregate pass or a curve over distinct scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.functions.columns import KEY, LABEL
from rareclass.operators import metrics, sampling, scoring
from rareclass.plans import sql_parts as q
from rareclass.session import run_dir
from rareclass.sources import tables
from rareclass.sources.models import TreeModel, load_models
from rareclass.sources.versioned import read_latest, write_version

MODELS = ["tree_a", "forest_b", "boost_c"]


def models(spark: SparkSession, data_dir: str, names=None) -> list[TreeModel]:
    found = load_models(tables.read_table(spark, data_dir, "tree_nodes"), names)
    order = names or sorted(found)
    return [found[n] for n in order]


def scored_labelled(spark: SparkSession, data_dir: str, model: str = "tree_a", threshold: float = 0.5
                    ) -> DataFrame:
    """``(ticket_id, fraud, score, prediction)`` of labelled sales under one model."""
    (m,) = models(spark, data_dir, [model])
    s = scoring.with_scores(tables.labelled_tickets(spark, data_dir), [m], [KEY, LABEL])
    return s.withColumnRenamed(f"score_{m.name}", "score").withColumn(
        "prediction", scoring.label_from_score("score", threshold))


_TREE_A = "model = 'tree_a'"
_ALL = "model IN ('tree_a', 'forest_b', 'boost_c')"
_SCORED_LAB_A = f"""WITH RECURSIVE {q.LABELLED}, {q.walk('lab', _TREE_A)},
sl AS (SELECT lab.ticket_id, lab.fraud, s.score, CASE WHEN s.score > 0.5 THEN 1 ELSE 0 END AS prediction
       FROM lab JOIN scores s USING (ticket_id))"""
_SCORED_LAB_ALL = f"""WITH RECURSIVE {q.LABELLED}, {q.walk('lab', _ALL)},
sl AS (SELECT lab.ticket_id, lab.fraud, s.model, s.score, CASE WHEN s.score > 0.5 THEN 1 ELSE 0 END AS prediction
       FROM lab JOIN scores s USING (ticket_id))"""
_SCORED_INC = f"WITH RECURSIVE {q.DISTINCT_INCOMING}, {q.walk('inc', _ALL)}"


def predict_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-class score of every new sale under each model."""
    ms = models(spark, data_dir, MODELS)
    wide = scoring.with_scores(tables.incoming(spark, data_dir), ms, [KEY])
    return scoring.long_scores(wide, ms, [KEY])


PREDICT_SCORES_SQL = f"{_SCORED_INC} SELECT ticket_id, model, score FROM scores"


def predict_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard label (score strictly above 0.5) of every new sale per model."""
    return predict_scores(spark, data_dir).select(KEY, "model", scoring.label_from_score("score").alias("prediction"))


PREDICT_LABELS_SQL = (f"{_SCORED_INC} SELECT ticket_id, model, "
                      f"CAST(CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS prediction FROM scores")


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of labelled sales under tree_a turned into labels at 0.5."""
    return scored_labelled(spark, data_dir)


APPLY_THRESHOLD_SQL = f"{_SCORED_LAB_A} SELECT ticket_id, fraud, score, CAST(prediction AS INTEGER) AS prediction FROM sl"


def meta_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each base model's hard label in a column named after the model."""
    ms = models(spark, data_dir, MODELS)
    wide = scoring.with_scores(tables.incoming(spark, data_dir), ms, [KEY])
    return wide.select(KEY, *[scoring.label_from_score(f"score_{m.name}").alias(m.name) for m in ms])


META_FEATURES_SQL = f"""{_SCORED_INC}
SELECT ticket_id, {', '.join(f"CAST(max(CASE WHEN model = '{m}' THEN (score > 0.5)::INT END) AS INTEGER) AS {m}"
                             for m in MODELS)}
FROM scores GROUP BY ticket_id"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_matrix(scored_labelled(spark, data_dir))


_GRID4 = "grid AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(fraud, prediction))"
CONFUSION_MATRIX_SQL = f"""{_SCORED_LAB_A}, {_GRID4}
SELECT CAST(g.fraud AS INTEGER) AS fraud, CAST(g.prediction AS INTEGER) AS prediction,
       CAST(count(sl.ticket_id) AS BIGINT) AS n
FROM grid g LEFT JOIN sl ON sl.fraud = g.fraud AND sl.prediction = g.prediction GROUP BY g.fraud, g.prediction"""


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.binary_metrics(scored_labelled(spark, data_dir))


_RATES = """
CASE WHEN tp + tn + fp + fn = 0 THEN 0.0 ELSE 100.0 * (tp + tn) / (tp + tn + fp + fn) END AS accuracy,
CASE WHEN tp + fp = 0 THEN 0.0 ELSE 100.0 * tp / (tp + fp) END AS precision,
CASE WHEN tp + fn = 0 THEN 0.0 ELSE 100.0 * tp / (tp + fn) END AS recall,
CASE WHEN tn + fp = 0 THEN 0.0 ELSE 100.0 * tn / (tn + fp) END AS specificity,
CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 200.0 * tp / (2 * tp + fp + fn) END AS f1"""
_COUNTS = """
CAST(count(*) FILTER (WHERE fraud = 0 AND prediction = 0) AS BIGINT) AS tn,
CAST(count(*) FILTER (WHERE fraud = 0 AND prediction = 1) AS BIGINT) AS fp,
CAST(count(*) FILTER (WHERE fraud = 1 AND prediction = 0) AS BIGINT) AS fn,
CAST(count(*) FILTER (WHERE fraud = 1 AND prediction = 1) AS BIGINT) AS tp"""
BINARY_METRICS_SQL = f"""{_SCORED_LAB_A}, c AS (SELECT {_COUNTS} FROM sl)
SELECT tn, fp, fn, tp, {_RATES} FROM c"""


def train_test_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of tree_a on the 70/30 split's train and test rows."""
    s = sampling.stratified_split(scored_labelled(spark, data_dir))
    return metrics.accuracy_by(s, "split")


TRAIN_TEST_ACCURACY_SQL = f"""{_SCORED_LAB_A}, {q.stratified_split('sl')}
SELECT split, CAST(count(*) AS BIGINT) AS n, 100.0 * count(*) FILTER (WHERE fraud = prediction) / count(*) AS accuracy
FROM sp GROUP BY split"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(scored_labelled(spark, data_dir))


def _div(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) = 0 THEN 0.0 ELSE CAST({a} AS DOUBLE) / ({b}) END"


CLASSIFICATION_REPORT_SQL = f"""{_SCORED_LAB_A}, c AS (SELECT {_COUNTS} FROM sl),
m AS (SELECT tn, fp, fn, tp, tn + fp + fn + tp AS n, tn + fp AS s0, fn + tp AS s1,
             {_div('tn', 'tn + fn')} AS p0, {_div('tn', 'tn + fp')} AS r0, {_div('2 * tn', '2 * tn + fn + fp')} AS f0,
             {_div('tp', 'tp + fp')} AS p1, {_div('tp', 'tp + fn')} AS r1, {_div('2 * tp', '2 * tp + fp + fn')} AS f1,
             {_div('tp + tn', 'tn + fp + fn + tp')} AS acc FROM c)
SELECT '0' AS "row", p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM m
UNION ALL SELECT '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM m
UNION ALL SELECT 'accuracy', NULL, NULL, acc, CAST(n AS BIGINT) FROM m
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM m
UNION ALL SELECT 'weighted avg', {_div('p0 * s0 + p1 * s1', 'n')}, {_div('r0 * s0 + r1 * s1', 'n')},
                 {_div('f0 * s0 + f1 * s1', 'n')}, CAST(n AS BIGINT) FROM m"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_curve(scored_labelled(spark, data_dir))


ROC_CURVE_SQL = f"""{_SCORED_LAB_A},
tot AS (SELECT count(*) FILTER (WHERE fraud = 1) AS P, count(*) FILTER (WHERE fraud <> 1) AS N FROM sl),
g AS (SELECT score AS s, count(*) FILTER (WHERE fraud = 1) AS pos, count(*) FILTER (WHERE fraud <> 1) AS neg
      FROM sl GROUP BY score),
c AS (SELECT s, pos, neg, sum(pos) OVER (ORDER BY s DESC) AS tp, sum(neg) OVER (ORDER BY s DESC) AS fp,
             row_number() OVER (ORDER BY s DESC) AS i, count(*) OVER () AS k,
             lead(pos) OVER (ORDER BY s DESC) AS pos_next, lead(neg) OVER (ORDER BY s DESC) AS neg_next FROM g)
SELECT CAST('Infinity' AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM tot WHERE P > 0 AND N > 0
UNION ALL
SELECT s, fp / N, tp / P FROM c, tot
WHERE P > 0 AND N > 0 AND (i = 1 OR i = k OR pos <> pos_next OR neg <> neg_next)"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(scored_labelled(spark, data_dir))


ROC_AUC_SQL = f"""{_SCORED_LAB_A},
pn AS (SELECT count(*) FILTER (WHERE fraud = 1) AS P, count(*) FILTER (WHERE fraud <> 1) AS N FROM sl),
g AS (SELECT score, count(*) FILTER (WHERE fraud = 1) AS pos, count(*) FILTER (WHERE fraud <> 1) AS neg
      FROM sl GROUP BY score),
c AS (SELECT pos, neg, sum(pos) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
      FROM g),
w AS (SELECT sum(neg * (cum - pos / 2.0)) AS above FROM c)
SELECT CASE WHEN P > 0 AND N > 0 THEN 1 - above / (CAST(P AS DOUBLE) * N) END AS auc,
       CAST(P AS BIGINT) AS n_pos, CAST(N AS BIGINT) AS n_neg FROM pn, w"""


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc_approx(scored_labelled(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.pr_curve(scored_labelled(spark, data_dir))


PR_CURVE_SQL = f"""{_SCORED_LAB_A},
tot AS (SELECT count(*) FILTER (WHERE fraud = 1) AS P FROM sl),
g AS (SELECT score AS s, count(*) FILTER (WHERE fraud = 1) AS pos, count(*) FILTER (WHERE fraud <> 1) AS neg
      FROM sl GROUP BY score),
c AS (SELECT s, sum(pos) OVER (ORDER BY s DESC) AS tp, sum(neg) OVER (ORDER BY s DESC) AS fp FROM g)
SELECT s AS threshold, CAST(tp AS DOUBLE) / (tp + fp) AS precision,
       CASE WHEN P = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / P END AS recall FROM c, tot
UNION ALL SELECT CAST(NULL AS DOUBLE), 1.0, 0.0"""


def _scored_all(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[TreeModel]]:
    ms = models(spark, data_dir, MODELS)
    wide = scoring.with_scores(tables.labelled_tickets(spark, data_dir), ms, [KEY, LABEL])
    wide = wide.withColumns({f"pred_{m.name}": scoring.label_from_score(f"score_{m.name}") for m in ms})
    return wide, ms


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion matrices of the three models on the same labelled sales."""
    wide, ms = _scored_all(spark, data_dir)
    return metrics.compare_models(wide, {m.name: f"pred_{m.name}" for m in ms})


COMPARE_MODELS_SQL = f"""{_SCORED_LAB_ALL},
grid AS (SELECT * FROM (VALUES {', '.join(f"('{m}', {a}, {p})" for m in MODELS for a in (0, 1) for p in (0, 1))})
         g(model, fraud, prediction))
SELECT g.model, CAST(g.fraud AS INTEGER) AS fraud, CAST(g.prediction AS INTEGER) AS prediction,
       CAST(count(sl.ticket_id) AS BIGINT) AS n
FROM grid g LEFT JOIN sl ON sl.model = g.model AND sl.fraud = g.fraud AND sl.prediction = g.prediction
GROUP BY g.model, g.fraud, g.prediction"""


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 of each model on labelled sales and the best one."""
    wide, ms = _scored_all(spark, data_dir)
    rows = None
    for m in ms:
        r = metrics.binary_metrics(wide, prediction=f"pred_{m.name}").select(F.lit(m.name).alias("model"), "f1")
        rows = r if rows is None else rows.unionByName(r)
    return metrics.best_by(rows, "f1", "model").select("model", "f1", "is_best")


BEST_MODEL_SQL = f"""{_SCORED_LAB_ALL},
c AS (SELECT model, count(*) FILTER (WHERE fraud = 1 AND prediction = 1) AS tp,
             count(*) FILTER (WHERE fraud = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE fraud = 1 AND prediction = 0) AS fn FROM sl GROUP BY model),
f AS (SELECT model, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 200.0 * tp / (2 * tp + fp + fn) END AS f1 FROM c)
SELECT model, f1, row_number() OVER (ORDER BY f1 DESC, model) = 1 AS is_best FROM f"""


def score_incoming_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         model: str = "boost_c") -> DataFrame:
    """Scores new sales with one model, writes the scored table as a new
    committed version (a rerun replaces it) and returns it read back."""
    (m,) = models(spark, data_dir, [model])
    wide = scoring.with_scores(tables.incoming(spark, data_dir), [m], [KEY, "sold_at"])
    scored = wide.withColumnRenamed(f"score_{m.name}", "score").withColumn(
        "prediction", scoring.label_from_score("score"))
    path = out_dir or run_dir(spark, "score_incoming_batch")
    write_version(scored, path)
    return read_latest(spark, path).select(KEY, "sold_at", "score", "prediction")


SCORE_INCOMING_BATCH_SQL = f"""WITH RECURSIVE {q.DISTINCT_INCOMING}, {q.walk('inc', "model = 'boost_c'")}
SELECT inc.ticket_id, inc.sold_at, s.score, CAST(CASE WHEN s.score > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS prediction
FROM inc JOIN scores s USING (ticket_id)"""


def write_run_results(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      run_id: str = "run_tree_a", model: str = "tree_a", threshold: float = 0.5) -> DataFrame:
    """Parameters and metrics of one evaluation run as long rows in a
    results folder partitioned by run id; a rerun replaces only that run."""
    m = metrics.binary_metrics(scored_labelled(spark, data_dir, model, threshold))
    names = ["accuracy", "precision", "recall", "specificity", "f1"]
    metric_rows = m.select(F.inline(F.array(*[
        F.struct(F.lit("metric").alias("kind"), F.lit(n).alias("name"), F.col(n).alias("value_num"),
                 F.lit(None).cast("string").alias("value_text")) for n in names])))
    params = spark.createDataFrame([("param", "model", None, model), ("param", "threshold", float(threshold), None)],
                                   "kind string, name string, value_num double, value_text string")
    rows = params.unionByName(metric_rows)
    path = out_dir or run_dir(spark, "write_run_results")
    write_version(rows, path, {"run_id": run_id})
    write_version(rows, path, {"run_id": run_id})
    back = read_latest(spark, path, ["run_id"]).where(F.col("run_id") == run_id)
    return back.select("run_id", "kind", "name", "value_num", "value_text")


WRITE_RUN_RESULTS_SQL = f"""{_SCORED_LAB_A}, c AS (SELECT {_COUNTS} FROM sl), m AS (SELECT {_RATES} FROM c)
SELECT 'run_tree_a' AS run_id, 'param' AS kind, 'model' AS name, CAST(NULL AS DOUBLE) AS value_num,
       'tree_a' AS value_text
UNION ALL SELECT 'run_tree_a', 'param', 'threshold', 0.5, NULL
UNION ALL SELECT 'run_tree_a', 'metric', 'accuracy', accuracy, NULL FROM m
UNION ALL SELECT 'run_tree_a', 'metric', 'precision', precision, NULL FROM m
UNION ALL SELECT 'run_tree_a', 'metric', 'recall', recall, NULL FROM m
UNION ALL SELECT 'run_tree_a', 'metric', 'specificity', specificity, NULL FROM m
UNION ALL SELECT 'run_tree_a', 'metric', 'f1', f1, NULL FROM m"""


def goss_sample(spark: SparkSession, data_dir: str, top_rate: float = 0.8, other_rate: float = 0.2,
                seed: int = 0) -> DataFrame:
    """One-side sampling by the gradient g = p - fraud of tree_a's score."""
    s = scored_labelled(spark, data_dir).withColumn("g", F.col("score") - F.col(LABEL))
    return sampling.goss_sample(s, "g", KEY, top_rate, other_rate, seed).select(KEY, LABEL, "g", "weight")
