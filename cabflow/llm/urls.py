"""Allow or block URLs by rules on hosts and paths.

A rule names a host and the start of a path. A URL is expanded into every
expression that a rule for it could have: its host or a parent domain, joined with
a start of its path, in the sizes that some rule has. Expressions meet
rules by the first four bytes of their SHA-256, full digests are compared after
that, and of the rules that fit the longest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
RULES = [
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
]
_LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path. Both are empty without a ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), *_LOWER), F.regexp_extract(url, parts, 2)


def judge_urls(urls: DataFrame, rules: DataFrame, otherwise: str = ALLOW) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``.

    ``rules`` has ``verdict`` and ``rule``, a host directly followed by the start
    of a path. A rule fits its host and all subdomains. Of equally long rules
    ``block`` wins. Where none fits, ``rule`` is NULL and the verdict
    ``otherwise``. NULL rules are ignored, and so are repeated ones.

    NULL and empty URLs have an empty host and path. URLs of any length are read
    whole. Repeated rows get equal verdicts. Columns that already have one of the
    four names are replaced; others stay. An empty table gives an empty result.
    """
    added = ["host", "path", "rule", "verdict"]
    keyed = rules.where("rule is not null").groupBy("rule").agg(F.max("verdict").alias("verdict"))
    digest = F.unhex(F.sha2("rule", 256))
    keyed = keyed.withColumns({"digest": digest, "short": F.substring(digest, 1, 4)})
    # Only hosts of as many labels and paths of as many characters as some rule has are tried.
    cut = F.instr("rule", "/")
    labels = F.regexp_count(F.when(cut > 0, F.left("rule", cut)).otherwise(F.col("rule")), F.lit(r"\.")) + 1
    length = F.when(cut > 0, F.length("rule") - cut + 1).otherwise(0)
    shapes = keyed.select(labels.cast("int").alias("labels"), length.cast("int").alias("length")).distinct()
    shapes = F.array(*[F.struct(F.lit(n).alias("labels"), F.lit(m).alias("length")) for n, m in sorted(map(tuple, shapes.collect())) or [(0, 0)]])

    host, path = host_and_path(F.col("url"))
    split = urls.select(*[c for c in urls.columns if c not in added], host.alias("host"), path.alias("path"))
    tried = split.select("host", "path").distinct().withColumns({"shapes": shapes, "n": F.size(F.split("host", r"\."))})
    fitting = "filter(shapes, s -> s.labels <= n AND s.length <= length(path))"
    expression = f"transform({fitting}, s -> concat(substring_index(host, '.', -s.labels), left(path, s.length)))"
    tried = tried.select("host", "path", F.explode(F.expr(expression)).alias("expression"))
    full = F.unhex(F.sha2("expression", 256))
    tried = tried.select("host", "path", full.alias("full"), F.substring(full, 1, 4).alias("short"))
    best = F.max(F.struct(F.length("rule").alias("n"), "verdict", "rule")).alias("_best")
    judged = tried.join(keyed, "short").where("full = digest").groupBy("host", "path").agg(best)
    return split.join(judged, ["host", "path"], "left").select(
        *[c for c in split.columns if c not in added], "host", "path",
        F.col("_best.rule").alias("rule"), F.coalesce("_best.verdict", F.lit(otherwise)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict of ``RULES`` on the URL of every page."""
    rules = spark.createDataFrame(RULES, "verdict string, rule string")
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url"), rules).drop("url")
