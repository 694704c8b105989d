"""Finds credentials in texts and tells them from look-alikes.

Candidates are all runs of key characters.  A random forest, trained on
labelled findings, judges them by their length, how often they change between
capitals, small letters and digits, how much of them is dictionary words,
whether they look like a path, and the two runs before them.  Everything runs
as Spark expressions inside one projection.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rareclass.llm.decision_trees import Split, tree_column, tree_of
from rareclass.llm.text_metrics import let

MASK = "[secret]"
_KEY, _GAP = "[A-Za-z0-9+/_.-]", "[^A-Za-z0-9+/_.-]"
#: Words that names, paths and slugs are made of.
DICTIONARY = ("about article assets backup build cache chapter class client config content data default docs document example "
              "file font function guide home html image images index info item lib local main model module name news node "
              "number order package page photo picture product project python release report sample score server share "
              "site source static style system table test text thumb time title update user value version video view web world "
              "change false forgotten hidden input invalid missing none null optional required reset string true wrong").split()
#: Words before a credential, and before identifiers that are no secret.
SECRET_WORDS = "api_key apikey auth authorization bearer credential key passwd password pwd secret token access_key private_key"
PUBLIC_WORDS = "build card checksum commit etag hash id invoice isbn md5 number order phone ref revision sha sha1 sha256 uuid version"


def _named(near: Column, words: str) -> Column:
    return F.lower(near).rlike(r"(^|[^a-z])(" + "|".join(words.split()) + r")([^a-z]|$)")


def _runs(text: Column) -> Column:
    """Every run of key characters, each with what stands between it and the next."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"{_KEY}+{_GAP}*"), F.lit(0))


def secret_core(run: Column) -> Column:
    """A run without what follows it and without full stops at its end."""
    return F.regexp_extract(run, "^[A-Za-z0-9+/_.-]*[A-Za-z0-9+/_-]", 0)


def _features(core: Column, before: Column, near: Column) -> Column:
    share = lambda c: c.cast("double") / F.greatest(F.length(core), F.lit(1))
    steps = F.regexp_replace(F.regexp_replace(F.regexp_replace(core, "[0-9]+", "9"), "[A-Z]+", "A"), "[a-z]+", "a")
    left = F.length(F.regexp_replace(F.lower(core), "|".join(sorted(DICTIONARY, key=len, reverse=True)), ""))
    return F.array(
        F.length(core).cast("double"), share(F.length(F.regexp_replace(steps, "[^9Aa]+", ""))), 1 - share(left),
        share(F.length(core) - F.length(F.regexp_replace(core, "[/.-]", ""))), share(F.length(F.regexp_replace(core, "[^0-9]", ""))),
        _named(near, SECRET_WORDS).cast("double"), _named(near, PUBLIC_WORDS).cast("double"), before.rlike("[=:]").cast("double"))


def labelled_findings(spark: SparkSession, copies: int = 40) -> DataFrame:
    """The built-in labelled table: ``text``, and ``secret``, the credential in
    it or null.  All values are invented: digests of running numbers."""
    k = F.col("id").cast("string")
    digest, upper = F.sha2(k, 256), F.upper(F.sha1(k))
    base64 = F.regexp_replace(F.base64(F.unhex(digest)), "=", "")
    digits = F.conv(F.substring(digest, 1, 13), 16, 10)
    small = F.translate(digest, "0123456789abcdef", "kqmzxwrtubpylche")
    mixed = F.translate(digest, "0123456789abcdef", "kQmzXwRtUbPyLcHe")
    size = (F.col("id") % 9).cast("int")
    part = lambda c, n: F.substr(c, F.lit(1), size + n)
    secrets = [
        ('token = "', F.sha1(k), '"'), ('the token = "', F.md5(k), '",'), ('TOKEN = "', upper, '"!!'), ("password: ", F.substring(base64, 1, 20), ""),
        ("api_key=", F.substring(base64, 1, 32), ""), ("secret = '", base64, "'"), ("Authorization: Bearer ", base64, ""),
        ("run with ", base64, " now"), ("access_key ", F.concat(F.lit("AKIA"), F.substring(upper, 1, 16)), ""), ('"### token = "', F.sha1(k), '"###'),
        ('{"id":"a1","token":"', F.sha1(k), '","page":2}'), ("see https://h1.example.com/x?user=1&token=", F.md5(k), "&page=2"),
        ("user1:", part(base64, 20), " logs in"), ("password: ", part(base64, 7), " for all"), ("password=", part(small, 8), " b2 or c3"),
        ('"api_key": "', part(mixed, 12), '"'), ("secret: ", part(mixed, 8), ", they said"), ("db_password='", part(F.sha1(k), 8), "' (a1)"),
    ]
    others = [
        F.concat(F.lit("commit "), F.sha1(k)), F.concat(F.lit("sha256 "), digest), F.concat(F.lit("md5 checksum "), F.md5(k)),
        F.concat(F.lit("call us at "), F.rpad(digits, 16, "7")), F.concat(F.lit("card number "), F.rpad(digits, 16, "3")),
        F.concat(F.lit("in docs/python/module-"), F.substring(digits, 1, 3), F.lit("/index.html")),
        F.concat(F.lit("see news-article-"), F.substring(digits, 1, 4), F.lit("-world-report")),
        F.concat(F.lit("token = example-value-sample-"), F.substring(digits, 1, 2)), F.concat(F.lit("order id "), F.substring(upper, 1, 18)),
        F.concat(F.lit("on 2024-01-01T10:00:00.000 or 192.168."), F.substring(digits, 1, 3), F.lit(".100.200.300")),
        F.concat(F.lit("Room "), F.substring(digits, 1, 3), F.lit(": open from 9 to 17, tickets cost 12.50 at https://www.example.org/en/"), F.substring(digits, 1, 5)),
        F.concat(F.lit("The old "), part(small, 1), F.lit(" and "), part(small, 8), F.lit(" went home; "), F.initcap(part(small, 12)), F.lit(": "), part(small, 4)),
        F.lit("Reset your password on this page. The secret garden has a key role, and every token counts towards authorization of the visit."),
        F.lit("Password: required. Token: string, api_key: none, secret = null; password = input, key: value"),
        F.concat(F.lit("the secret "), part(small, 3), F.lit(" was a key "), part(small, 6), F.lit(" to him, said "), F.initcap(part(small, 4))),
    ]
    rows = [F.struct(F.concat(F.lit(a), value, F.lit(b)).alias("text"), value.alias("secret")) for a, value, b in secrets]
    rows += [F.struct(text.alias("text"), F.lit(None).cast("string").alias("secret")) for text in others]
    return spark.range(copies).select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def candidates(text: Column, plain: int = 0) -> Column:
    """An array of ``(core, x)`` of the runs in ``text``, without those of up to
    ``plain`` characters that have no digit and no secret word before them."""
    def found(t: Column) -> Column:
        run = lambda i: F.coalesce(F.get(t["runs"], i), F.lit(""))
        near = lambda i: F.concat(run(i - 2), run(i - 1))
        judged = lambda w, i: (F.length(w) > plain) | w.rlike("[0-9]") | (t["named"] & _named(near(i), SECRET_WORDS))
        places = F.filter(F.transform(t["runs"], lambda w, i: F.when(judged(w, i), i)), lambda i: i.isNotNull())
        return F.transform(places, lambda i: let(secret_core(run(i)), lambda core: F.struct(
            core.alias("core"), _features(core, run(i - 1), near(i)).alias("x"))))
    return let(F.struct(_runs(text).alias("runs"), F.coalesce(_named(text, SECRET_WORDS), F.lit(False)).alias("named")), found)


def fit_secret_forest(labelled: DataFrame, trees: int = 15, depth: int = 5) -> list[Split | float]:
    """A random forest over the candidates of ``text`` that tells whether one is ``secret``."""
    rows = labelled.select("secret", F.explode(candidates(F.col("text"))).alias("c"))
    rows = rows.select(F.coalesce(F.col("c.core") == F.col("secret"), F.lit(False)).cast("double").alias("label"),
                       array_to_vector("c.x").alias("features")).coalesce(1)
    model = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=1).fit(rows)
    return [tree_of(t) for t in model.trees]


def _highest(node: Split | float, low: list[float], high: list[float]) -> float:
    """The highest value of a tree for features between ``low`` and ``high``."""
    if not isinstance(node, Split):
        return node
    sides = [node.low] * (low[node.feature] <= node.threshold) + [node.high] * (high[node.feature] > node.threshold)
    return max(_highest(side, low, high) for side in sides)


def plain_length(forest: list[Split | float], threshold: float) -> int:
    """Up to this length ``forest`` takes no run for a credential that has no
    digit and no secret word before it, whatever its other features are."""
    length = 0
    while length < 100 and sum(_highest(t, [0.0] * 8, [length + 1.0, 1, 1, 1, 0, 0, 1, 1]) for t in forest) < threshold * len(forest):
        length += 1
    return length


def scan_secrets(docs: DataFrame, forest: list[Split | float], threshold: float = 0.5, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: an array of ``(value, score)`` of the
    candidates that the forest takes for credentials, in text order; it
    replaces a column of that name.  Null and empty texts have none."""
    def scored(c: Column) -> Column:
        votes = sum((tree_column(t, lambda i: F.get(c["x"], F.lit(i))) for t in forest), F.lit(0.0))
        return F.struct(c["core"].alias("value"), (votes / len(forest)).alias("score"))
    found = F.transform(candidates(F.col(text), plain_length(forest, threshold)), scored)
    return docs.withColumn("secrets", F.filter(found, lambda s: s["score"] >= threshold))


def mask_secrets(text: Column, secrets: Column) -> Column:
    """``text`` with every run that is a value in ``secrets`` replaced by ``MASK``."""
    def masked(values: Column) -> Column:
        one = lambda run: let(secret_core(run), lambda core: F.when(
            F.array_contains(values, core), F.concat(F.lit(MASK), F.substr(run, F.length(core) + 1))).otherwise(run))
        return F.concat(F.regexp_extract(text, f"^{_GAP}*", 0), F.array_join(F.transform(_runs(text), one), ""))
    return F.when(F.size(secrets) > 0, let(secrets["value"], masked)).otherwise(text)
