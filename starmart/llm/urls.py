"""Allow or block URLs using rules with a classifier fallback, entirely within the JVM.

The classifier is a logistic regression on hashed character n-grams of the host and the path.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    base64,
    coalesce,
    col,
    concat,
    exp,
    explode,
    flatten,
    lit,
    lower,
    md5,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from starmart.llm.examples import bounded_sample
from starmart.llm.expressions import split_characters, let, build_number_lookup
from starmart.llm.texts import text_or_empty
from starmart.sources.scratch import materialized

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_NGRAM_SIZES = (3, 4, 5)

# Keywords for sites usually excluded from corpora: gambling, adult, pills, ads, piracy and scams.
_BLOCKED_TOPICS = """
casino poker bets betting slots jackpot lottery roulette adult porn xxx escort webcam nude pills
viagra cialis steroids ads adserver tracker popunder clicks spam seo-links torrent warez keygen
cracked replica payday-loan get-rich giveaway prize-winner login-verify malware
"""
# Keywords for benign sites.
_ALLOWED_TOPICS = """
news wiki library university school museum science health recipes travel weather sports music
history garden docs forum journal research archive city council books magazine software support
community energy finance nature photos radio review shop studio theatre transport tutorial law
medicine language maths roads downloads education careers climate design events family farming
"""


@dataclass(frozen=True)
class UrlModel:
    """A logistic model for blocking URLs: one log-odds weight per hash bucket and an intercept."""

    weights: tuple[float, ...]
    intercept: float

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL with this host and path should be blocked."""
        get_weight = build_number_lookup(self.weights)
        # `hash` and `pmod` map a number to the same bucket as `HashingTF`.
        buckets = transform(
            _hash_ngrams(host, path), lambda g: pmod(F.hash(g), len(self.weights))
        )
        log_odds = aggregate(
            array_distinct(buckets),
            lit(self.intercept),
            lambda acc, i: acc + get_weight(i),
        )
        return 1 / (1 + exp(-log_odds))


def fit_url_model(
    labelled: DataFrame,
    max_examples: int = 100_000,
    num_buckets: int = 1 << 14,
    ridge: float = 1e-3,
) -> UrlModel:
    """Fit a model on at most `max_examples` distinct rows with a `url` and a boolean `blocked`.

    Rows with a null URL or label are dropped. If either class is absent, the model allows all URLs.
    """
    sample = bounded_sample(labelled.select("url", "blocked").dropna(), max_examples)
    featurized = sample.select(
        _hash_ngrams(*split_url("url")).alias("grams"),
        col("blocked").cast("double").alias("label"),
    )
    hasher = HashingTF(
        numFeatures=num_buckets, binary=True, inputCol="grams", outputCol="features"
    )
    regression = LogisticRegression(
        regParam=ridge, standardization=False, maxIter=30, tol=1e-4
    )
    with materialized(featurized, "examples") as examples:
        if examples.select("label").distinct().count() < 2:
            return UrlModel((0.0,), 0.0)
        model = regression.fit(hasher.transform(examples))
    return UrlModel(tuple(model.coefficients.toArray().tolist()), model.intercept)


def build_seed_urls(
    spark: SparkSession, num_templates: int = 16, num_random: int = 100
) -> DataFrame:
    """Build a small synthetic training set from topic keywords, for use when no labels exist.

    Both classes share the same URL templates, so only the keywords separate them. `num_random`
    pseudorandom site names are labelled as allowed so the model learns not to block unknown sites.
    """

    def label_topics(keywords: str, blocked: bool) -> DataFrame:
        topic = explode(split(lit(keywords.strip()), r"\s")).alias("topic")
        return spark.range(1).select(topic, lit(blocked).alias("blocked"))

    def choose(*options: str) -> Column:
        choices = lit(list(options))
        return choices[pmod(F.hash("shape", choices), len(options))]

    random_name = regexp_replace(base64(unhex(md5(F.hex("id")))), "[^a-z]", "")
    examples = (
        label_topics(_BLOCKED_TOPICS, True)
        .union(label_topics(_ALLOWED_TOPICS, False))
        .union(spark.range(num_random).select(random_name, lit(False)))
        .withColumn("shape", explode(sequence(lit(1), lit(num_templates))))
    )
    url = concat(
        choose("https://", "https://www.", "http://m.", "https://blog."),
        choose("*", "*", "*-online", "best-*", "*24", "my*", "all-*-hub"),
        choose(".example.com", ".example.net", ".example.org", ".example"),
        choose("/", "/en/", "/de/", "/es/", "/fr/"),
        choose("", "*", "index.html", "2024/17", "page/305/"),
    )
    return examples.select(replace(url, lit("*"), "topic").alias("url"), "blocked")


def split_url(url: Column | str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first `://`, or empty strings."""
    host, path = (
        regexp_extract(text_or_empty(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return translate(host, ascii_uppercase, ascii_lowercase), path


def filter_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    model: UrlModel,
    max_probability: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add `host`, `path`, the matching `rule`, `verdict` and `block_probability`.

    `rules` maps a host and path prefix, such as `example.com/en/`, to `allow` or `block`. Rules
    also match subdomains. The longest match takes precedence, with ties going to the longer host.
    If no rule matches, a URL is blocked when its probability exceeds `max_probability`.

    A URL that is null, empty or missing `://` gets an empty host and path and falls back to the
    model. Rows are scored independently without truncation, so duplicates get identical results
    and empty input gives empty output. Other columns pass through, including nulls; existing
    columns with an output column's name are overwritten.
    """
    if any(
        "/" not in rule or verdict not in (ALLOW, BLOCK)
        for rule, verdict in rules.items()
    ):
        raise ValueError("a rule maps host/path to allow or block")
    host, path = col("host"), col("path")
    best_match = lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda rule: (len(rule), rule.index("/"))):
        domain, prefix = rule.split("/", 1)
        is_match = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
            f"/{prefix}"
        )
        rule_struct = struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
        best_match = when(is_match, rule_struct).otherwise(best_match)

    model_verdict = when(col("block_probability") > max_probability, BLOCK).otherwise(
        ALLOW
    )
    return (
        pages.withColumns(dict(zip(("host", "path"), split_url(url_col))))
        .withColumns({"rule": best_match["rule"], "verdict": best_match["verdict"]})
        .withColumn("block_probability", model.block_probability(host, path))
        .withColumn("verdict", coalesce("verdict", model_verdict))
    )


def _hash_ngrams(host: Column, path: Column) -> Column:
    """Hash host and path n-grams into a shared feature space, marking boundaries with spaces."""

    def hash_part(chars: Column) -> Column:
        def hash_ngrams_at(_: Column, index: Column) -> Column:
            return array(
                *(xxhash64(F.slice(chars, index + 1, n)) for n in _NGRAM_SIZES)
            )

        return flatten(transform(chars, hash_ngrams_at))

    padded_parts = (concat(lit(" "), lower(part), lit(" ")) for part in (host, path))
    return concat(*(let(split_characters(part), hash_part) for part in padded_parts))
