"""Allow or block URLs by pattern rules, without evaluating every rule against every URL.

Each rule is indexed by one literal token that every matching URL must contain, choosing the token
that is least frequent among the URLs. Joining a URL's tokens to this index gives its candidate
rules, and only their regular expressions are evaluated.

A pattern is a host, optionally followed by a path, as in ``example.org/en/``. It matches that host
and its subdomains when the URL's path starts with the pattern's path. ``*`` matches any characters
within the host or within the path, and ``^`` matches a token boundary.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.expressions import with_non_inlined_columns, find_matches
from starforge.operators.joins import split_join
from starforge.storage.scratch import materialize

RULE_COLUMNS = ("pattern", "verdict", "priority")

_TOKEN = "[A-Za-z0-9]+"
_TOKEN_BOUNDARY = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
# Next to a wildcard or at the end of a path prefix, a literal may be only part of a URL token.
_WHOLE_TOKEN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*|\z)"
# Every URL gets this token. Rules with no complete literal token are indexed under it.
_CATCH_ALL_TOKEN = ""


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to a path, query or fragment, lowercasing A-Z."""
    return _ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to a query or fragment."""
    return _extract_url_part(url, 2)


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, int]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of (pattern, verdict, priority) tuples."""
    rows = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    typed_rows = rows.cast(
        "array<struct<pattern: string, verdict: string, priority: int>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_rows))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path`` and the best matching rule's columns based on each row's ``url``.

    ``rules`` has the :data:`RULE_COLUMNS` and may be of any size. Matching rules are ranked by
    highest priority, then longest pattern, then ``allow`` first, then reverse alphabetical order.
    If no rule matches, the verdict is ``default`` and the pattern is null.

    A null URL, or one without ``://``, has an empty host and path. Duplicate rows are preserved,
    and the added columns overwrite input columns of the same name. Rules with a null pattern or
    verdict are ignored, and a null priority is treated as 0.
    """
    parsed_pages = with_non_inlined_columns(
        pages, host=extract_host(F.col("url")), path=extract_path(F.col("url"))
    )
    rows = parsed_pages.select(
        F.struct("*").alias("row"), F.concat("host", "path").alias("address")
    )
    tokens = F.array_append(
        F.array_distinct(find_matches(F.col("address"), _TOKEN)), _CATCH_ALL_TOKEN
    )
    url_tokens = (
        rows.select("address").distinct().withColumn("token", F.explode(tokens))
    )

    rule_index = materialize(index_rules(rules, url_tokens.select("token")))
    matches = split_join(url_tokens, rule_index, "token").filter(
        F.rlike("address", "regex")
    )
    precedence = F.struct(
        "priority", F.length("pattern"), F.col("verdict") == "allow", "pattern"
    )
    best_matches = matches.groupBy("address").agg(
        F.max_by(F.struct(*RULE_COLUMNS), precedence).alias("rule")
    )

    row_with_verdict = (
        F.col("row")
        .withField("pattern", F.col("rule.pattern"))
        .withField("verdict", F.coalesce("rule.verdict", F.lit(default)))
        .withField("priority", F.col("rule.priority"))
    )
    return (
        split_join(rows, best_matches, "address", "left")
        .select(row_with_verdict.alias("row"))
        .select("row.*")
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Add each rule's ``regex`` and its index ``token``, the least frequent in ``url_tokens``."""
    valid_rules = rules.select(
        "pattern", "verdict", F.zeroifnull("priority").alias("priority")
    ).dropna()
    host = _ascii_lower(F.substring_index("pattern", "/", 1))
    path = F.substr("pattern", F.length(host) + 1)
    literal_tokens = find_matches(
        F.concat(host, F.when(path == "", "/").otherwise(path)), _WHOLE_TOKEN
    )
    rule_tokens = valid_rules.withColumn(
        "token", F.explode(F.array_append(literal_tokens, _CATCH_ALL_TOKEN))
    )

    token_counts = split_join(
        rule_tokens, url_tokens.groupBy("token").count(), "token", "left"
    )
    sort_key = F.struct(F.zeroifnull("count"), -F.length("token"), "token")
    indexed_rules = token_counts.groupBy(*RULE_COLUMNS).agg(
        F.min_by("token", sort_key).alias("token")
    )

    path_regex = F.when(path == "", r"(?:/|\z)").otherwise(
        _pattern_to_regex(path, ".*")
    )
    regex = F.concat(
        F.lit(r"(?s)^(?:[^/]*\.)?"), _pattern_to_regex(host, "[^/]*"), path_regex
    )
    return indexed_rules.withColumn("regex", regex)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _pattern_to_regex(pattern: Column, wildcard: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\\.\[\]{}()+?$|]", r"\\$0")
    with_boundaries = F.replace(escaped, F.lit("^"), F.lit(_TOKEN_BOUNDARY))
    return F.replace(with_boundaries, F.lit("*"), F.lit(wildcard))
