"""Allow or block pages using host and path rules, without joining the pages to the rules."""

from __future__ import annotations

import math
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellframe.llm.bloom_cascade import BloomCascade, fingerprint
from cellframe.scratch import Materialized, materialize

# A cascade uses at most eight bytes per rule or block list URL.
RULES_PER_CASCADE = 5_000_000
VERDICTS = ("allow", "block")
_URL_PARTS = r"://([^/?#]*)([^?#]*)"
_RULE = (
    "struct<length: int, verdict: string, host_length: int, host: string, path: string>"
)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    block_list: DataFrame | None = None,
) -> DataFrame:
    """Classify (``page_id``, ``url``) rows, returning ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has columns ``verdict``, ``host`` and ``path``. A rule matches pages on its host or any subdomain whose
    path starts with the rule's path. The longest match wins; ties prefer a block, then the longer host. If no rule
    matches, ``rule`` is null and the page is blocked if a ``url`` in ``block_list`` has exactly the same host and
    path; otherwise it gets the ``default`` verdict.

    A URL that is null or lacks ``://`` has an empty host and path, and is ignored in ``block_list``. A null rule path
    is treated as empty, and rules without a host or a valid verdict are ignored. Duplicate rules and block list URLs
    have no extra effect. Duplicate pages and pages with a null id are classified normally. Empty inputs are valid.

    A page's candidate keys are all combinations of its host suffixes and path prefixes. Bloom filter cascades, built
    over the keys of all pages, test membership in the rules and the block list with no false positives.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default must be one of {VERDICTS}")
    host, path = (
        F.coalesce(F.regexp_extract("url", _URL_PARTS, group), F.lit(""))
        for group in (1, 2)
    )
    url_cols = _ascii_lower(host).alias("host"), path.alias("path")
    classified = pages.select(
        "page_id",
        *url_cols,
        F.lit(None).cast(_RULE).alias("best"),
        F.lit(False).alias("listed"),
    )
    valid_rules = rules.filter(F.col("verdict").isin(*VERDICTS))
    normalized_rules = valid_rules.select(
        "verdict",
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    for batch in _split_into_batches(normalized_rules):
        classified = _apply_rules(materialize(classified), batch)
    for batch in (
        _split_into_batches(block_list.select(*url_cols))
        if block_list is not None
        else ()
    ):
        classified = _apply_block_list(materialize(classified), batch)
    verdict = F.coalesce(
        "best.verdict", F.when(F.col("listed"), "block"), F.lit(default)
    )
    rule = F.concat("best.host", "best.path")
    return classified.select(
        "page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict")
    )


def _split_into_batches(entries: DataFrame) -> Iterator[DataFrame]:
    """Hash-partition the entries that have a host into batches whose cascades are small enough to broadcast."""
    with materialize(entries.filter(F.col("host") != "")) as materialized:
        num_batches = math.ceil(materialized.count / RULES_PER_CASCADE)
        for batch_id in range(num_batches):
            yield materialized.rows.filter(
                F.pmod(F.xxhash64("host", "path"), F.lit(num_batches)) == batch_id
            )


def _apply_rules(pages: Materialized, rules: DataFrame) -> DataFrame:
    """Update each page's ``best`` match from ``rules``. Pages are materialized so the key universe cannot change."""
    num_labels = F.size(F.split("host", r"\."))
    path_length = F.length("path")
    # Safe to collect: n distinct lengths require about n * n / 2 characters of rules, so both lists are small.
    label_counts, path_lengths = rules.agg(
        F.collect_set(num_labels), F.collect_set(path_length)
    ).first()
    suffix_lengths = F.filter(
        F.lit(label_counts).cast("array<int>"), lambda count: count <= num_labels
    )
    prefix_lengths = F.filter(
        F.lit(path_lengths).cast("array<int>"), lambda length: length <= path_length
    )
    nested_candidates = F.transform(
        suffix_lengths,
        lambda count: F.flatten(
            F.transform(prefix_lengths, lambda length: _candidate_rules(count, length))
        ),
    )
    candidates = pages.rows.withColumn("candidates", F.flatten(nested_candidates))
    keys = F.transform(
        "candidates",
        lambda rule: fingerprint(rule["verdict"], rule["host"], rule["path"]),
    )

    rule_keys = rules.select(
        fingerprint("verdict", "host", "path").alias("key")
    ).select("key.*")
    universe_size = pages.count * len(VERDICTS) * len(label_counts) * len(path_lengths)
    cascade = BloomCascade.build(
        rule_keys, candidates.select(F.inline(keys)), universe_size
    )
    matching_rules = F.filter("candidates", lambda _, index: F.get("is_rule", index))
    flagged = candidates.withColumn("is_rule", cascade.which_listed(keys))
    return flagged.withColumn(
        "best", F.greatest("best", F.array_max(matching_rules))
    ).select(pages.rows.columns)


def _apply_block_list(pages: Materialized, block_list: DataFrame) -> DataFrame:
    """Set ``listed`` on the pages whose host and path appear in ``block_list``."""
    key = F.array(fingerprint("host", "path"))
    cascade = BloomCascade.build(
        block_list.select(F.inline(key)), pages.rows.select(F.inline(key)), pages.count
    )
    return pages.rows.withColumn(
        "listed", F.col("listed") | cascade.which_listed(key)[0]
    )


def _candidate_rules(labels: Column, path_length: Column) -> Column:
    """Build the page's candidate rules for a host label count and path length, with fields in precedence order."""
    host = F.call_function("substring_index", F.col("host"), F.lit("."), -labels)
    path = F.left("path", path_length)
    rules = (
        F.struct(
            F.length(host) + path_length, F.lit(verdict), F.length(host), host, path
        )
        for verdict in VERDICTS
    )
    return F.array(*(rule.cast(_RULE) for rule in rules))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
