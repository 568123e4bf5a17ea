"""URL filtering with curated rules, falling back to gradient-boosted trees for unmatched URLs.

All model features are derived from the URL itself, so pages can be classified before they are
fetched. See Ma et al., "Beyond Blacklists", 2009.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meritflow.errors import InputError, require_known, require_positive
from meritflow.functions.constants import constant_table
from meritflow.operators.joins import lookup_join, salted_join
from meritflow.storage.files import Folder
from meritflow.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Count each character by removing it and comparing lengths, which is linear for a fixed alphabet.
_ENTROPY_EXPR = """aggregate(
    transform(array_distinct(regexp_extract_all(url, '(?s).', 0)),
              c -> 1 - length(replace(url, c)) / length(url)),
    0D, (bits, share) -> bits - share * log2(share))"""

LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "host_digit_ratio": "regexp_count(host, '[0-9]') / greatest(length(host), 1)",
    "entropy": _ENTROPY_EXPR,
    "n_parameters": "regexp_count(query, '[^&]+')",
    "query_length": "length(query)",
}

# Host and path affixes. Each is frequency-encoded and target-encoded (by block rate).
AFFIXES = {
    "top_level": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "site": "substring_index(host, '.', -3)",
    "section": "lower(regexp_extract(path, '^/([^/]*+)/'))",
    "extension": r"lower(regexp_extract(path, '\\.([^./]*+)$'))",
}

# Pseudo-count for smoothing each affix's block rate towards the global rate.
_PRIOR_WEIGHT = 20
# Training uses out-of-fold block rates to avoid target leakage.
_NUM_FOLDS = 5

# Keywords that indicate gambling, adult and pharmacy spam.
SPAM_WORDS = (
    "adult bets betting casino escort jackpot pills porn spam viagra xxx".split()
)

# A page is low quality if it is below this word count or above this symbol-to-character ratio.
_MIN_WORDS = 50
_SYMBOLS, _MOST_SYMBOLS = "[#*$%|]", 0.05
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
)

# Written last, so a model without this file is incomplete.
_MODEL_FILE = "model.json"


@dataclass(frozen=True)
class Rule:
    """A ``verdict`` for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        require_known("verdict", [self.verdict], (ALLOW, BLOCK))


# A short list of rules, or a DataFrame of any size with ``verdict``, ``host`` and ``path`` columns.
Rules = Sequence[Rule] | DataFrame


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees (None if training had fewer than two classes) and their feature statistics."""

    trees: GBTClassificationModel | None
    affixes: DataFrame
    block_rate: float

    def with_block_score(self, urls: DataFrame) -> DataFrame:
        """Add a ``block_score`` between 0 and 1 to the output of :func:`parse_urls`."""
        if self.trees is None:
            return urls.withColumn("block_score", F.lit(self.block_rate))
        scored_df = self.trees.transform(
            _with_features(urls, self.affixes, self.block_rate, "rate")
        )
        return scored_df.select(
            *urls.columns, vector_to_array("probability")[1].alias("block_score")
        )

    def save(self, path: str) -> None:
        """Write the model to a new folder, so that later jobs can :meth:`load` it."""
        folder = Folder(self.affixes.sparkSession, path)
        self.affixes.write.parquet(folder.path("affixes"))
        if self.trees is not None:
            self.trees.save(folder.path("trees"))
        metadata = {"has_trees": self.trees is not None, "block_rate": self.block_rate}
        folder.write_json(
            _MODEL_FILE, metadata | {"features": [*LEXICAL_FEATURES, *AFFIXES]}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "UrlModel":
        """A saved model. One that was trained on other features is refused."""
        folder = Folder(spark, path)
        if not folder.exists(_MODEL_FILE):
            raise InputError(f"there is no complete URL model in {path}")
        metadata = folder.read_json(_MODEL_FILE)
        if metadata["features"] != [*LEXICAL_FEATURES, *AFFIXES]:
            raise InputError(
                f"the URL model in {path} has other features; train it again"
            )
        trees = (
            GBTClassificationModel.load(folder.path("trees"))
            if metadata["has_trees"]
            else None
        )
        return cls(
            trees, spark.read.parquet(folder.path("affixes")), metadata["block_rate"]
        )


def parse_urls(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols`` plus non-null ``url``, ``host``, ``path`` and ``query`` columns.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    The path runs from there to ``?`` or ``#``. Without ``://``, all three parts are empty.
    """
    url = F.coalesce("url", F.lit(""))
    pattern = r"://([^/?#]*)([^?#]*)\??([^#]*)"
    host, path, query = (F.regexp_extract(url, pattern, group) for group in (1, 2, 3))
    host = F.translate(host, ascii_uppercase, ascii_lowercase)
    parts = {"url": url, "host": host, "path": path, "query": query}
    return df.select(
        *passthrough_cols, *(part.alias(name) for name, part in parts.items())
    )


def label_by_rules(pages: DataFrame, rules: Rules) -> DataFrame:
    """Return the ``url`` and ``blocked`` label of each page that matches a rule."""
    matched_df = _with_matching_rule(materialize(parse_urls(pages)), rules).filter(
        "rule IS NOT NULL"
    )
    return matched_df.select("url", (F.col("verdict") == BLOCK).alias("blocked"))


def label_by_content(
    pages: DataFrame, spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Return each fetched page's ``url`` with a ``blocked`` label derived from its ``html``.

    A page is blocked if its visible text is too short, is symbol-heavy or has any of the lowercase
    ``spam_words``. Unlike rules, this covers every crawled host. Null ``html`` gets a null label.
    """
    text_df = pages.select(
        "url", F.lower(F.regexp_replace("html", _MARKUP_PATTERN, " ")).alias("text")
    )
    is_low_quality = (
        (F.size("words") < _MIN_WORDS)
        | (F.regexp_count("text", F.lit(_SYMBOLS)) > _MOST_SYMBOLS * F.length("text"))
        | F.arrays_overlap("words", F.lit(list(spam_words)).cast("array<string>"))
    )
    words_df = text_df.withColumn(
        "words", F.regexp_extract_all("text", F.lit(r"[\pL\pM]++"), 0)
    )
    return words_df.select(
        "url", F.when(F.isnotnull("text"), is_low_quality).alias("blocked")
    )


def train_url_model(
    labelled_df: DataFrame,
    *,
    max_urls: int = 100_000,
    n_trees: int = 20,
    depth: int = 4,
) -> UrlModel:
    """Train a model on deduplicated ``url`` and ``blocked`` pairs, ignoring null labels.

    At most ``max_urls`` rows are sampled, by hash so that training is reproducible. With a single
    class the model always predicts that class, and with no labels it allows every URL.
    """
    require_positive(max_urls=max_urls, n_trees=n_trees, depth=depth)
    sample_df = _bounded_sample(labelled_df, max_urls).withColumn(
        "fold", F.pmod(F.hash("url"), _NUM_FOLDS)
    )
    examples = materialize(parse_urls(sample_df, "fold", "label"))
    n_examples, block_rate = examples.selectExpr(
        "count(*)", "coalesce(avg(label), 0D)"
    ).first()

    def build_rate_expr(condition: str) -> str:
        smoothed_count = (
            f"sum(if({condition}, label, 0)) + {_PRIOR_WEIGHT * block_rate}D"
        )
        return f"({smoothed_count}) / (count_if({condition}) + {_PRIOR_WEIGHT})"

    affix_stats = materialize(
        examples.select(
            F.explode(F.array(*map(_affix_key, AFFIXES))).alias("affix"), "*"
        )
        .groupBy("affix")
        .agg(
            F.expr(f"count(1) / {n_examples} AS share"),
            F.expr(f"{build_rate_expr('true')} AS rate"),
            F.array(
                *(
                    F.expr(build_rate_expr(f"fold != {fold}"))
                    for fold in range(_NUM_FOLDS)
                )
            ).alias("by_fold"),
        )
    )
    if block_rate in (0, 1):
        return UrlModel(None, affix_stats, block_rate)
    classifier = GBTClassifier(maxIter=n_trees, maxDepth=depth, stepSize=0.3, seed=0)
    train_df = materialize(
        _with_features(examples, affix_stats, block_rate, "by_fold[fold]")
    )
    return UrlModel(classifier.fit(train_df), affix_stats, block_rate)


def classify_urls(
    pages: DataFrame, rules: Rules, model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` per row.

    The longest matching rule takes precedence, with ties broken by the longer host and then in
    favour of blocking. If no rule matches, a URL is blocked when its score exceeds ``threshold``.

    Matching uses equi-joins, so it scales to large rule sets. Duplicate rows get identical results.
    A null or empty URL has an empty host and path and falls back to the model. URL length is not
    limited. Other columns are ignored, and empty input gives empty output.
    """
    model_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    scored_df = model.with_block_score(parse_urls(pages, "page_id")).drop(
        "url", "query"
    )
    verdict = F.coalesce("verdict", model_verdict).alias("verdict")
    joined_df = _with_matching_rule(materialize(scored_df), rules)
    return joined_df.select("page_id", "host", "path", "rule", verdict, "block_score")


def _with_matching_rule(urls: DataFrame, rules: Rules) -> DataFrame:
    """Add the best-matching ``rule`` and its ``verdict`` to materialized ``urls``.

    Joins on each suffix of ``host``, then on only those prefixes of ``path`` whose length matches
    a rule for that suffix.
    """
    if not isinstance(rules, DataFrame):
        schema = "verdict string, host string, path string"
        rules = constant_table(
            urls.sparkSession, [vars(rule) for rule in rules], schema
        )
    strictest = F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK).otherwise(ALLOW)
    normalized_df = rules.selectExpr(
        "lower(host) AS suffix", "coalesce(path, '/') AS prefix", "verdict"
    )
    rules_df = materialize(
        normalized_df.groupBy("suffix", "prefix").agg(strictest.alias("verdict"))
    )
    prefix_lengths = materialize(
        rules_df.selectExpr("suffix", "length(prefix) AS size").distinct()
    )
    max_depth = prefix_lengths.selectExpr(
        r"coalesce(max(regexp_count(suffix, '\\.')), 0) + 1"
    ).first()[0]

    suffixes = f"transform(sequence(1, {max_depth}), depth -> substring_index(host, '.', -depth))"
    suffix_df = urls.selectExpr(
        "host", "path", f"explode(array_distinct({suffixes})) AS suffix"
    )
    prefix = F.left("path", "size").alias("prefix")
    prefix_df = lookup_join(suffix_df, prefix_lengths, ["suffix"]).select("*", prefix)
    priority_expr = (
        "(length(suffix || prefix), length(suffix), suffix || prefix AS rule, verdict)"
    )
    best_matches = (
        lookup_join(prefix_df, rules_df, ["suffix", "prefix"])
        .groupBy("host", "path")
        .agg(F.expr(f"max({priority_expr}) AS best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    return salted_join(
        urls, materialize(best_matches).hint("merge"), ["host", "path"], "left"
    )


def _bounded_sample(labelled_df: DataFrame, size: int) -> DataFrame:
    """Return up to ``size`` distinct labelled examples with the lowest hashes."""
    # Filter after materializing, or Catalyst would evaluate an expensive label several times.
    distinct_df = materialize(
        labelled_df.selectExpr("url", "double(blocked) AS label")
        .distinct()
        .withColumn("lot", F.expr(f"0.5 + xxhash64(url, label) / {2.0**64}D"))
    ).filter("label IS NOT NULL")
    # Downsample first so that each partition does not send a full top-N to the final task.
    fraction = (2 * size + 100) / max(distinct_df.count(), 1)
    return distinct_df.filter(F.col("lot") <= fraction).orderBy("lot").limit(size)


def _affix_key(kind: str) -> Column:
    return F.xxhash64(F.lit(kind), F.expr(AFFIXES[kind]))


def _with_features(
    urls: DataFrame, affix_stats: DataFrame, block_rate: float, rate_field: str
) -> DataFrame:
    """Add the ``features`` vector. ``affix_stats`` is broadcast, as the sample size bounds it."""
    feature_cols = [F.expr(expr) for expr in LEXICAL_FEATURES.values()]
    joined_df = urls
    for kind in AFFIXES:
        key = f"{kind}_key"
        lookup_df = affix_stats.select(
            F.col("affix").alias(key), F.struct("*").alias(kind)
        )
        joined_df = joined_df.withColumn(key, _affix_key(kind)).join(
            F.broadcast(lookup_df), key, "left"
        )
        feature_cols.append(F.expr(f"coalesce({kind}.share, 0D)"))
        feature_cols.append(F.expr(f"coalesce({kind}.{rate_field}, {block_rate}D)"))
    features = array_to_vector(F.array(*(col.cast("double") for col in feature_cols)))
    return joined_df.select(*urls.columns, features.alias("features"))
