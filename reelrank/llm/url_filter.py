"""URL filter: explicit rules first, and for all other addresses a logistic model of their characters."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.sources.workspace import materialise

ALLOW, BLOCK = "allow", "block"

# Verdicts by domain and path prefix. A rule covers its host and all subdomains.
RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

# Labelled addresses that one model is fitted on, at most.
MAX_TRAINING_ROWS = 20_000
GRAM_CHARS = 3


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, ASCII letters in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), upper, upper.lower())


def path_of(url: Column) -> Column:
    """What follows the host, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule that covers the address, or null."""
    choice = [F.lit(None).cast("string")]
    for rule in sorted(rules, key=len, reverse=True):
        domain, prefix = rule.split("/", 1)
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit("/" + prefix))
        choice.insert(-1, F.when(fits, F.lit(rule)))
    return F.coalesce(*choice)


def _rule_verdict(rule: Column, rules: dict[str, str]) -> Column:
    verdict = F.lit(None).cast("string")
    for name, decision in rules.items():
        verdict = F.when(rule == name, F.lit(decision)).otherwise(verdict)
    return verdict


def _grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, with marks at both ends so that the shortest address has one."""
    marked = F.concat(F.lit("^^"), host, F.lit("|"), path, F.lit("$"))
    starts = F.sequence(F.lit(1), F.length(marked) - (GRAM_CHARS - 1))
    return F.transform(starts, lambda i: F.substr(marked, i, F.lit(GRAM_CHARS)))


def fit_url_model(labelled: DataFrame, buckets: int = 1 << 14) -> PipelineModel | None:
    """Fit a logistic regression on hashed n-grams of a small table ``host, path, verdict``.

    Returns null when the table lacks one of the verdicts: there is nothing to tell apart.
    """
    rows = labelled.select(
        _grams(F.col("host"), F.col("path")).alias("grams"), (F.col("verdict") == BLOCK).cast("double").alias("label")
    )
    if rows.select("label").distinct().count() < 2:
        return None
    steps = [
        HashingTF(inputCol="grams", outputCol="features", numFeatures=buckets, binary=True),
        LogisticRegression(regParam=0.01, maxIter=30),
    ]
    return Pipeline(stages=steps).fit(rows)


def judge_urls(
    pages: DataFrame,
    labelled: DataFrame | None = None,
    rules: dict[str, str] = RULES,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every page.

    The longest rule decides; other pages get the model's verdict. Without a
    ``labelled`` table (``host, path, verdict``) the model learns from the pages
    that rules decide, from at most ``max_training_rows`` distinct addresses
    chosen by hash. A model that cannot be fitted allows. Null urls and urls
    without ``://`` have an empty host and path.
    """
    split = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = split.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = ruled.withColumn("by_rule", _rule_verdict(F.col("rule"), rules))
    if labelled is None:
        known = ruled.where("by_rule is not null").select("host", "path", F.col("by_rule").alias("verdict")).distinct()
        # Written, so that the steps of the fit do not read all pages again.
        labelled = materialise(known.orderBy(F.xxhash64("host", "path"), "host", "path").limit(max_training_rows), "labelled-urls")
    model = fit_url_model(labelled)
    if model is None:
        learned = ruled.withColumn("prediction", F.lit(0.0))
    else:
        learned = model.transform(ruled.withColumn("grams", _grams(F.col("host"), F.col("path"))))
    guess = F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW)
    return learned.select("page_id", "host", "path", "rule", F.coalesce("by_rule", guess).alias("verdict"))
