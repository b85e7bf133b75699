"""URL filtering: explicit rules first, then naive Bayes over the words in the host and path.

Names are segmented into words before scoring, so a model trained on ``casino-win`` and ``free-bets`` also
recognises ``freecasinobets``. The word counts and the model are DataFrames, and neither is collected or truncated.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.lineage import materialize
from demandcast.llm.rows import (
    column,
    row_digest,
    lookup_by_digest,
    text_or_empty,
    unique_column_name,
)
from demandcast.llm.segmentation import letter_runs, segment_names

ALLOW, BLOCK = "allow", "block"

# Words that indicate gambling, adult and spam sites when they appear as whole tokens in a host name.
UNWANTED_WORDS = (
    *("bets", "betting", "casino", "gambling", "jackpot", "poker", "roulette", "slots"),
    *("adult", "escort", "porn", "sex", "xxx"),
    *("payday", "pills", "spam", "viagra", "warez"),
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlModel:
    """A multinomial naive Bayes model in log odds of blocking: a ``prior``, and a ``weight`` per ``field`` and ``word``.

    ``costs`` is the unigram model used for word segmentation.
    """

    costs: DataFrame
    weights: DataFrame
    prior: float


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` to ``/``, ``?`` or ``#``, lowercasing A-Z; empty without ``://``."""
    return F.translate(
        F.regexp_extract(url, "://([^/?#]*)", 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def extract_visible_text(html: Column) -> Column:
    """Strip tags, scripts, styles and character references from HTML. Approximate, but sufficient for word counts."""
    return F.regexp_replace(
        html, r"(?is)<(?:(script|style)\b.*?(?:</\1>|\z)|[^<>]*+>)|&#?\w++;", " "
    )


def label_by_host_words(
    pages: DataFrame,
    unwanted_words: Sequence[str] = UNWANTED_WORDS,
    *,
    url_col: str = "url",
) -> DataFrame:
    """Generate weak labels: a ``url`` is ``blocked`` if its host contains an unwanted word as a whole token."""
    host_tokens = letter_runs(url_host(text_or_empty(url_col)))
    is_blocked = F.exists(host_tokens, lambda token: token.isin(*unwanted_words))
    return pages.select(column(url_col).alias("url"), is_blocked.alias("blocked"))


def fit_url_model(
    examples: DataFrame, costs: DataFrame, smoothing: float = 1.0
) -> UrlModel:
    """Fit a naive Bayes model on all ``examples``, which have ``url`` and ``blocked`` columns.

    Rows with a null in either column are dropped, and the rest are deduplicated. Each word gets a pseudocount of
    ``smoothing``, split between the classes in proportion to their size so that rare words are not biased towards
    either. A model fitted without blocked examples allows everything.
    """
    urls = materialize(examples.select("url", "blocked").dropna().distinct())
    names = materialize(
        urls.select("blocked", _explode_url_names(F.col("url")))
        .groupBy("field", "name", "blocked")
        .count()
    )
    words = names.join(segment_names(names, costs), "name").withColumn(
        "word", F.explode("words")
    )
    num_blocked = F.sum(F.col("count") * F.col("blocked").cast("int"))
    counts = materialize(
        words.groupBy("field", "word").agg(
            num_blocked.alias("bad"), (F.sum("count") - num_blocked).alias("good")
        )
    )

    num_blocked_urls, num_allowed_urls = urls.agg(
        F.count_if("blocked"), F.count_if(~F.col("blocked"))
    ).first()
    num_blocked_words, num_allowed_words = counts.agg(
        F.sum("bad"), F.sum("good")
    ).first()
    weight = F.lit(0.0)
    if num_blocked_words and num_allowed_words:
        epsilon = smoothing / (num_blocked_words + num_allowed_words)
        weight = F.log(
            (F.col("bad") / num_blocked_words + epsilon)
            / (F.col("good") / num_allowed_words + epsilon)
        )
    prior = math.log((num_blocked_urls + 1) / (num_allowed_urls + 1))
    return UrlModel(
        costs, counts.select("field", "word", weight.alias("weight")), prior
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    *,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, the model's ``log_odds`` of blocking, and the ``verdict``.

    The longest matching rule takes precedence; ties go to the longer host, then to the blocking rule. If no rule
    matches, a URL is blocked when its log odds are above 0. Out-of-vocabulary words are ignored, and a null or
    malformed URL, whose host and path are empty, is classified by the prior alone. Equal URLs get equal verdicts;
    ``id_col`` is only used to distribute them across tasks.
    """
    url = text_or_empty(url_col)
    normalized_col = unique_column_name(pages, "_wording")
    weight_col = unique_column_name(pages, "_weight")
    # Normalize so that URLs differing only in digits, punctuation or query string are scored once.
    normalized_pages = pages.withColumn(normalized_col, _wording(url))
    normalized_urls = materialize(
        normalized_pages.select(F.col(normalized_col).alias("wording")).distinct()
    )
    scores = _score_url_tokens(normalized_urls, model).toDF(normalized_col, weight_col)
    log_odds = F.zeroifnull(weight_col) + model.prior

    host, path = url_host(url), url_path(url)
    rule = _match_rule(host, path, rules)
    verdict = F.coalesce(rule["verdict"], F.when(log_odds > 0, BLOCK).otherwise(ALLOW))
    output_cols = {
        "host": host,
        "path": path,
        "rule": rule["text"],
        "log_odds": log_odds,
        "verdict": verdict,
    }
    return (
        lookup_by_digest(normalized_pages, scores, [normalized_col], id_col)
        .withColumns(output_cols)
        .drop(normalized_col, weight_col)
    )


def _wording(url: Column) -> Column:
    """Normalize a URL to the alphabetic tokens of its host and path."""
    host, path = (
        F.array_join(letter_runs(part), ".") for part in (url_host(url), url_path(url))
    )
    return F.concat(F.lit("://"), host, F.lit("/"), path)


def _explode_url_names(url: Column) -> Column:
    """Explode a URL into one (``field``, ``name``) row per alphabetic token in its host and path."""

    def tag_tokens(field: str, part: Column) -> Column:
        return F.transform(
            letter_runs(part),
            lambda token: F.struct(F.lit(field).alias("field"), token.alias("name")),
        )

    return F.inline(
        F.concat(tag_tokens("host", url_host(url)), tag_tokens("path", url_path(url)))
    )


def _score_url_tokens(normalized_urls: DataFrame, model: UrlModel) -> DataFrame:
    """Sum the word weights of each normalized URL, using decimals so that summation order cannot change a verdict."""
    keyed_urls = normalized_urls.withColumn("key", row_digest("wording"))
    url_names = keyed_urls.select("key", _explode_url_names(F.col("wording")))
    names = materialize(url_names.select("field", "name").distinct())
    words = names.join(segment_names(names, model.costs), "name")
    words = materialize(
        words.select(
            "field", row_digest("name").alias("name"), F.explode("words").alias("word")
        )
    )
    word_weights = lookup_by_digest(
        words, model.weights, ["field", "word"], "name", "inner"
    )
    name_weights = word_weights.groupBy("field", "name").agg(
        F.sum(F.col("weight").cast("decimal(18,12)")).alias("weight")
    )
    url_names = lookup_by_digest(
        url_names.withColumn("name", row_digest("name")),
        materialize(name_weights),
        ["field", "name"],
        "key",
    )
    totals = url_names.groupBy("key").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    return materialize(keyed_urls.join(totals, "key").select("wording", "weight"))


def _match_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    case_expr = F.when(
        F.lit(False), F.lit(None).cast("struct<text:string,verdict:string>")
    )
    for rule in sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict != BLOCK,
        ),
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        result = F.struct(
            F.lit(rule.host + rule.path).alias("text"),
            F.lit(rule.verdict).alias("verdict"),
        )
        case_expr = case_expr.when(is_match, result)
    return case_expr
