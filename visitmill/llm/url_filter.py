"""URL filtering by allow and block rules on hosts and paths, using an equi-join that scales to any number of rules.

Each URL is expanded into the expressions a rule could match: a host suffix followed by a path prefix. Expressions
are joined to rules on a four-byte SHA-256 prefix, and matches are verified against the full digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    length,
    lit,
    regexp_extract,
    sha2,
    split,
    struct,
    substring,
    unhex,
    xxhash64,
)

from visitmill.llm.corpus import ascii_lower
from visitmill.operators.joins import bloom_prefilter, salted_join
from visitmill.sources.scratch import materialize

RULE_SCHEMA = "host string, path string, verdict string"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the best matching ``rule`` and the ``verdict`` for each page's ``url``.

    A rule (``host``, ``path``, ``verdict`` of allow or block) matches its host and all subdomains when the URL path
    starts with the rule path, which must be empty or begin with a slash. The longest rule takes precedence, then
    the longer host, then block over allow. If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path follows, up to
    ``?`` or ``#``. Both are empty if the URL is null or lacks ``://``. Every row is evaluated, including duplicates
    and rows with a null id, and other columns are not read. A null rule path is treated as empty; otherwise
    incomplete rules are ignored. Long URLs are not truncated, and empty input returns no rows.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    page_key = struct("page_id", xxhash64("url").alias("url_hash")).alias("page")
    urls = pages.select(page_key, ascii_lower(host).alias("host"), path.alias("path"))
    hashed_rules = materialize(_hash_rules(rules, prefix_bytes))
    expressions = materialize(
        bloom_prefilter(
            _hash_url_expressions(urls, hashed_rules, prefix_bytes),
            hashed_rules,
            ["prefix"],
        )
    )
    matches = salted_join(expressions, hashed_rules, ["prefix"]).filter(
        col("digest") == col("rule_digest")
    )
    best_matches = matches.groupBy("page").agg(F.max("precedence").alias("winner"))
    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    return urls.join(best_matches, "page", "left").select(
        "page.page_id", "host", "path", "winner.rule", verdict
    )


def _digest(expression: Column) -> Column:
    return unhex(sha2(expression, 256))


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    host = ascii_lower("host")
    path = coalesce("path", lit(""))
    rule = concat(host, path)
    precedence = struct(
        length(rule).alias("length"),
        length(host).alias("host"),
        "verdict",
        rule.alias("rule"),
    )
    valid_rules = rules.filter(
        host.rlike("^[^/]+$")
        & path.rlike("^(/|$)")
        & col("verdict").isin("allow", "block")
    )
    return valid_rules.select(
        substring(_digest(rule), 1, prefix_bytes).alias("prefix"),
        _digest(rule).alias("rule_digest"),
        F.size(split(host, r"\.")).alias("host_labels"),
        length(path).alias("path_length"),
        precedence.alias("precedence"),
    ).distinct()


def _hash_url_expressions(
    urls: DataFrame, rules: DataFrame, prefix_bytes: int
) -> DataFrame:
    """Return each URL expression's ``digest`` and ``prefix``, using only host depths and path lengths found in rules."""
    host_depths, path_lengths = rules.agg(
        collect_set("host_labels"), collect_set("path_length")
    ).first()

    def explode_sizes(sizes: list[int], max_size: Column) -> Column:
        return explode(
            F.filter(lit(sizes).cast("array<int>"), lambda size: size <= max_size)
        )

    hosts = urls.withColumn("labels", split("host", r"\.")).withColumn(
        "depth", explode_sizes(host_depths, F.size("labels"))
    )
    candidates = hosts.withColumn("length", explode_sizes(path_lengths, length("path")))
    host_suffix = array_join(F.slice("labels", -col("depth"), col("depth")), ".")
    digests = candidates.select(
        "page", _digest(concat(host_suffix, left("path", "length"))).alias("digest")
    )
    return digests.withColumn("prefix", substring("digest", 1, prefix_bytes))
