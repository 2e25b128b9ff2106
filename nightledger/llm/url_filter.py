"""Allow or block pages by host and path rules, without joining pages to rules.

Each URL has a few *lookup keys*: every host suffix and path prefix with the label count and path
length of some rule, paired with each verdict. The rules are stored in a Bloom filter cascade whose
universe is the lookup keys of all pages. Classification is then a projection, so pages are never
shuffled and large hosts cause no skew.
"""

import json
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.bloom_cascade import BloomCascade
from nightledger.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_MATCH_SCHEMA = "struct<length: int, host_length: int, verdict: string, rule: string>"


def classify_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = ALLOW,
    rules_per_cascade: int = 1_000_000,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matched ``rule`` and ``verdict`` for each page.

    The host follows the first ``://`` and is ASCII-lowercased; the path runs from there to ``?`` or
    ``#``. Both are empty for a null URL or one without ``://``. Duplicate rows are preserved.

    ``rules_df`` has ``host``, ``path`` and a ``verdict`` of allow or block. A rule matches its host
    and all subdomains if its path is a prefix of the URL's path. The longest match wins; ties go to
    the longer host, then to block. If no rule matches, ``rule`` is null and the verdict is
    ``default``. A null path is treated as empty; rules without a host or verdict are ignored.

    Each cascade is embedded in the query plan, so it is limited to about ``rules_per_cascade``
    rules. Larger rule sets are hash-partitioned, and the partitions are applied sequentially.
    """
    rule_keys_df = rules_df.where(
        f"host <> '' AND verdict IN ('{ALLOW}', '{BLOCK}')"
    ).select(
        _build_rule_key(
            _lowercase_ascii(F.col("host")),
            F.coalesce("path", F.lit("")),
            F.col("verdict"),
        ).alias("key")
    )
    lookup_keys = _build_url_lookup_keys(rule_keys_df)
    classified_df = pages_df.select(
        "page_id",
        _lowercase_ascii(_extract_url_part(1)).alias("host"),
        _extract_url_part(2).alias("path"),
        F.lit(None).cast(_MATCH_SCHEMA).alias("best"),
    )
    num_partitions = -(-rule_keys_df.count() // rules_per_cascade)
    for partition in range(num_partitions):
        classified_df = _apply_rule_partition(
            materialize(classified_df) if partition else classified_df,
            rule_keys_df,
            lookup_keys,
            partition,
            num_partitions,
        )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return classified_df.select("page_id", "host", "path", "best.rule", verdict)


def _apply_rule_partition(
    classified_df: DataFrame,
    rule_keys_df: DataFrame,
    lookup_keys: Column,
    partition: int,
    num_partitions: int,
) -> DataFrame:
    """Update each page's ``best`` match using the rules in one hash partition."""

    def is_in_partition(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(num_partitions)) == partition

    def to_match(key: Column) -> Column:
        rule = F.concat(key["host"], key["path"])
        return F.struct(
            F.length(rule), F.length(key["host"]), key["verdict"], rule
        ).cast(_MATCH_SCHEMA)

    lookup_keys = F.filter(lookup_keys, is_in_partition)
    universe_df = classified_df.select(F.explode(lookup_keys).alias("key"))
    cascade = BloomCascade.build(
        rule_keys_df.where(is_in_partition(F.col("key"))), universe_df
    )
    matches = F.transform(F.filter(lookup_keys, cascade.holds), to_match)
    return classified_df.withColumn("best", F.greatest("best", F.array_max(matches)))


def _build_url_lookup_keys(rule_keys_df: DataFrame) -> Column:
    """Build lookup keys from ``host`` and ``path`` for each rule shape (label count, path length)."""
    shapes_df = rule_keys_df.selectExpr(
        "size(split(key.host, '[.]'))", "length(key.path)"
    ).distinct()
    rule_shapes = F.from_json(
        F.lit(json.dumps(sorted(shapes_df.collect()))), "array<array<int>>"
    )

    def build_keys_for_shape(shape: Column) -> Column:
        host = F.call_function("substring_index", F.col("host"), F.lit("."), -shape[0])
        path = F.left("path", shape[1])
        return F.array(
            *(_build_rule_key(host, path, F.lit(verdict)) for verdict in (ALLOW, BLOCK))
        )

    applicable_shapes = F.filter(
        rule_shapes, lambda shape: shape[1] <= F.length("path")
    )
    return F.flatten(F.transform(applicable_shapes, build_keys_for_shape))


def _build_rule_key(host: Column, path: Column, verdict: Column) -> Column:
    return F.struct(host.alias("host"), path.alias("path"), verdict.alias("verdict"))


def _extract_url_part(group: int) -> Column:
    return F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group), F.lit(""))


def _lowercase_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
