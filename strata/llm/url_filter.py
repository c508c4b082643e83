"""Verdicts on page addresses: explicit rules first, a learned classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled addresses.  Everything runs as
DataFrame expressions and Spark ML stages inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRAMS = (3, 4, 5)
HASHED_FEATURES = 1 << 14
#: Probability of being unwanted above which an address is blocked; in doubt it stays.
BLOCK_ABOVE = 0.65

#: Words in the names of sites that a text corpus does not want: gambling, dubious medicine,
#: adult content, loans, fakes, pirated software, and pages made for search engines or adverts.
UNWANTED_WORDS = """
casino poker roulette blackjack baccarat betting bookmaker sportsbook lottery jackpot slots bingo viagra cialis pills steroids
slimming painkillers porn sex escort nude webcams xxx adult hentai payday loans creditfix forex replica rolex counterfeit warez
keygen torrents cracked spam backlinks linkfarm clickbait popunder adserver ads banners tracker phishing malware getrich
""".split()
#: Words in the names of sites with ordinary texts.
WANTED_WORDS = """
weather library museum university garden recipes travel history science football theatre city health radio music encyclopedia
mountain station forest harbour teacher writer morning gazette archive journal school river kitchen country physics language
tradition election painting nation bicycle railway village hospital parliament literature chemistry orchestra island festival
bakery furniture carpenter engineer astronomy philosophy geography zeitung nachrichten wissenschaft bibliothek universidad
noticias biblioteca gobierno journaux actualites mairie musee ecole culture cinema photo nature animals climate economy court
""".split()
#: Words that both kinds of sites put beside them, so that these tell nothing.
_BESIDE = "best top my the free online win cheap hot royal 24 world direct club shop zone live farm track money".split()
#: Addresses that both kinds of names are put into.
_FRAMES = (
    "http://{}.com/", "https://www.{}.org/news/2021/03/745.html", "http://m.{}.net/a/33/", "https://blog.{}.info/post-408",
    "http://{}.co.uk/en/index.php?id=5", "https://{}.example/de/7", "https://shop.{}.io/fr/item/12",
)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path`` of ``url``; both empty without ``://``."""
    start = F.instr("url", "://")
    rest = F.when(start > 0, F.substring("url", start + 3, F.length("url"))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return pages.withColumns(
        {
            "host": F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), ascii_uppercase, ascii_lowercase),
            "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1),
        }
    )


def matching_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits ``host`` and ``path``, else null.

    Rules are ``(verdict, "host/path")``; a rule fits its host and all
    subdomains where the path begins with its own.
    """
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = rule.partition("/")
        own = (F.col("host") == host) | F.col("host").endswith("." + host)
        fits = F.when(own & F.col("path").startswith(slash + path), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def _grams() -> Column:
    address = F.concat(F.lit("^"), "host", F.lit(" "), F.regexp_replace("path", "[0-9]+", "0"), F.lit("$"))
    cut = lambda n: F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(address) - n + 1)), lambda i: F.substring(address, i, F.lit(n))
    )
    return F.concat(*map(cut, GRAMS))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in training table ``(url, label, site)``, 1 for unwanted.

    Site names put one telling word before or after a word that tells nothing.
    """
    rows = []
    for words, label in ((UNWANTED_WORDS, 1.0), (WANTED_WORDS, 0.0)):
        for k, word in enumerate(words):
            for turn in range(7):
                beside = _BESIDE[(k + 5 * turn) % len(_BESIDE)]
                site = (f"{word}-{beside}", f"{beside}-{word}", f"{beside}{word}", word)[turn % 4]
                rows.append((_FRAMES[(k + turn) % len(_FRAMES)].format(site), label, site))
    return spark.createDataFrame(rows, "url string, label double, site string")


def fit_urls(labelled: DataFrame) -> PipelineModel:
    """Fit the classifier on ``labelled (url, label)``."""
    stages = [
        HashingTF(inputCol="grams", outputCol="features", numFeatures=HASHED_FEATURES, binary=True),
        LogisticRegression(regParam=0.02, maxIter=50, threshold=BLOCK_ABOVE),
    ]
    return Pipeline(stages=stages).fit(with_host_and_path(labelled).select("label", _grams().alias("grams")))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], model: PipelineModel) -> DataFrame:
    """``(page_id, host, path, rule, verdict)``: the longest fitting rule's verdict, else the model's.

    A null url, or one without ``://``, has an empty host and path, fits no
    rule and is allowed.  Columns other than ``page_id`` and ``url`` are ignored.
    """
    split = with_host_and_path(pages.select("page_id", "url")).select(
        "page_id", "host", "path", matching_rule(rules).alias("match"), _grams().alias("grams")
    )
    learned = F.when((F.col("prediction") == 1) & (F.col("host") != ""), "block").otherwise("allow")
    return model.transform(split).select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"), F.coalesce("match.verdict", learned).alias("verdict")
    )
