"""URL filtering: explicit rules first, then gradient-boosted trees on lexical URL features.

Parsing, features, rules and trees are all SQL expressions, so classification is a single pass without a
shuffle or a Python worker. Only training collects rows to the driver, as a sample of bounded size.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tenura.functions.expressions import case_when, literal
from tenura.llm.boosting import BoostingConfig, Forest, fit_forest
from tenura.llm.frames import bounded_sample
from tenura.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
BOOSTING_CONFIG = BoostingConfig(trees=40, learning_rate=0.3, sample_rows=30_000)
URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# URL parts whose most frequent values are target-encoded as their block rate among the labelled URLs.
TARGET_ENCODED_PARTS = ("host_suffix", "file_suffix", "first_folder")
MAX_ENCODED_VALUES = 64
# Pseudo-count that smooths each value's block rate towards the overall rate.
BLOCK_RATE_PRIOR_WEIGHT = 20


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host and all its subdomains, applied to paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule's display name, such as `example.org/fr/`."""
        return self.host + self.path


def _matches(column: str, pattern: str) -> str:
    return f"regexp_count({column}, '{pattern}')"


def _match_ratio(column: str, pattern: str) -> str:
    return f"{_matches(column, pattern)} / greatest(length({column}), 1)"


def _entropy(column: str) -> str:
    characters = f"array_distinct(regexp_extract_all({column}, '(?s).', 0))"
    frequencies = f"transform({characters}, c -> 1 - length(replace({column}, c)) / length({column}))"
    return f"aggregate({frequencies}, 0D, (bits, share) -> bits - share * log2(share))"


FEATURES = {
    "length": "length(address)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "query_length": "length(query)",
    "host_depth": _matches("host", "[^.]+"),
    "path_depth": _matches("path", "[^/]+"),
    "digit_ratio": _match_ratio("address", "[0-9]"),
    "host_digit_ratio": _match_ratio("host", "[0-9]"),
    "host_hyphens": _matches("host", "-"),
    "escapes": _matches("address", "%"),
    "entropy": _entropy("address"),
    "host_entropy": _entropy("host"),
    "parameters": _matches("query", "[^&]+"),
    "parameters_with_value": _matches("query", "=[^&]+"),
    "host_suffix_length": "length(host_suffix)",
    "file_suffix_length": "length(file_suffix)",
}


def _feature_array(features: Iterable[str]) -> str:
    return f"array({', '.join(f'double({feature})' for feature in features)})"


@dataclass(frozen=True)
class BlockRates:
    """Target encoding of one URL part: smoothed block rates for frequent values, plus the overall rate."""

    part: str
    common: dict[str, float]
    overall: float

    @classmethod
    def fit(cls, part: str, sample: Sequence[Row]) -> "BlockRates":
        """Estimate block rates from rows that contain the URL part and the `blocked` label."""
        total_counts = Counter(row[part] for row in sample)
        blocked_counts = Counter(row[part] for row in sample if row.blocked)
        overall_rate = (blocked_counts.total() + 1) / (total_counts.total() + 2)
        value_rates = {
            value: (blocked_counts[value] + BLOCK_RATE_PRIOR_WEIGHT * overall_rate)
            / (count + BLOCK_RATE_PRIOR_WEIGHT)
            for value, count in total_counts.most_common(MAX_ENCODED_VALUES)
            if count > 1
        }
        return cls(part, value_rates, overall_rate)

    def of(self, row: Row) -> float:
        """Return the block rate for the row's value, falling back to the overall rate."""
        return self.common.get(row[self.part], self.overall)

    def sql(self) -> str:
        """Return the block rate lookup as a SQL expression."""
        cases = (
            (f"{self.part} = {literal(value)}", rate)
            for value, rate in self.common.items()
        )
        return case_when(cases, self.overall)


@dataclass(frozen=True)
class UrlModel:
    """A tree ensemble whose inputs are `FEATURES` followed by the block rates."""

    rates: Sequence[BlockRates]
    forest: Forest

    def block_score(self) -> Column:
        """Return the block probability. Features are bound to a lambda argument to compute them once for all trees."""
        features = _feature_array(
            [*FEATURES.values(), *(encoder.sql() for encoder in self.rates)]
        )
        return F.expr(
            f"transform(array({features}), x -> {self.forest.probability_sql('x')})[0]"
        )


def _parse_urls(urls: DataFrame, *passthrough_cols: Column) -> DataFrame:
    address = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path, query = (
        F.regexp_extract(address, URL_PATTERN, group) for group in (1, 2, 3)
    )
    parts_df = urls.select(
        *passthrough_cols,
        address.alias("address"),
        F.translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
        query.alias("query"),
    )
    return parts_df.withColumns(
        {
            "host_suffix": F.substring_index("host", ".", -1),
            "file_suffix": F.regexp_extract(
                F.substring_index("path", "/", -1), r"\.([^.]*)\z", 1
            ),
            "first_folder": F.regexp_extract("path", "^/([^/]*)/", 1),
        }
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching rule as struct(name, verdict). Block rules take precedence on ties."""
    branches = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    ):
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        rule_struct = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        branches.append(F.when(is_match, rule_struct))
    return F.coalesce(
        *branches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def label_by_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return (url, verdict) rows for pages that match a rule, for use as training labels."""
    labelled_df = _parse_urls(pages).select(
        F.col("address").alias("url"),
        _match_longest_rule(rules).verdict.alias("verdict"),
    )
    return labelled_df.filter(F.isnotnull("verdict"))


def fit_url_model(
    labelled_df: DataFrame, config: BoostingConfig = BOOSTING_CONFIG
) -> UrlModel:
    """Fit a block probability model on at most `config.sample_rows` distinct (url, verdict) rows.

    Rows with a verdict other than allow or block are ignored. With no rows, the model always predicts 0.5.
    """
    examples_df = (
        labelled_df.filter(F.col("verdict").isin(ALLOW, BLOCK))
        .select("url", "verdict")
        .distinct()
    )
    parsed_df = _parse_urls(examples_df, (F.col("verdict") == BLOCK).alias("blocked"))
    lexical_expr = f"{_feature_array(FEATURES.values())} AS lexical"
    features_df = parsed_df.selectExpr(
        "xxhash64(address) AS url_hash", lexical_expr, *TARGET_ENCODED_PARTS, "blocked"
    )
    sample = (
        materialize(bounded_sample(features_df, config.sample_rows))
        .drop("url_hash")
        .collect()
    )
    encoders = [BlockRates.fit(part, sample) for part in TARGET_ENCODED_PARTS]
    features = np.array(
        [[*row.lexical, *(encoder.of(row) for encoder in encoders)] for row in sample]
    )
    labels = np.array([row.blocked for row in sample], np.float64)
    return UrlModel(
        encoders,
        fit_forest(features.reshape(-1, len(FEATURES) + len(encoders)), labels, config),
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return one (page_id, host, path, rule, verdict, block_score) row per page.

    The host runs from the first `://` up to `/`, `?` or `#`, with A-Z lower-cased; the path continues up
    to `?` or `#`. Both are empty for a null URL or one without `://`. If no rule matches, `rule` is
    null and the page is blocked if its score exceeds the threshold. URLs are never truncated,
    null and duplicate ids pass through, and other columns are ignored.
    """
    parsed_df = _parse_urls(pages, F.col("page_id"))
    scored_df = parsed_df.withColumns(
        {"ruling": _match_longest_rule(rules), "block_score": model.block_score()}
    )
    prediction = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    rule = F.col("ruling.name").alias("rule")
    verdict = F.coalesce("ruling.verdict", prediction).alias("verdict")
    return scored_df.select("page_id", "host", "path", rule, verdict, "block_score")
