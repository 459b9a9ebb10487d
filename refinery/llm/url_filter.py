"""Match URLs against allowlists and blocklists of any size, using a map-side Bloom filter and then an exact join."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    first,
    flatten,
    isnull,
    left,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from refinery.llm.batches import sanitize_text, unique_column_name
from refinery.llm.bloom import BlockedBloomFilter
from refinery.operators.joins import lookup
from refinery.session import materialize

ALLOW, BLOCK = "allow", "block"

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters used only for referral tracking.
TRACKING_PARAMETER_PATTERN = r"\A(?:utm_[a-z]+|fbclid|gclid|msclkid)(?:=|\z)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is no `://`."""
    return _ascii_lower(regexp_extract(url, URL_PARTS_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return regexp_extract(url, URL_PARTS_PATTERN, 2)


def canonical_url(url: Column) -> Column:
    """Normalise a URL to its host, path and sorted query parameters. Return null if there is no host.

    Strips the scheme, user info, `www.`, default port, trailing dot or slash, tracking parameters and fragment.
    """
    host = regexp_replace(
        extract_host(url), r"(?s)\A(?:.*@)?(?:www\.)?|\.?(?::80|:443)?\z", ""
    )
    path = regexp_replace(extract_path(url), r"/\z", "")
    params = split(regexp_extract(url, URL_PARTS_PATTERN, 3), "&")
    canonical_params = sort_array(
        F.filter(
            params,
            lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
        )
    )
    query = nullif(concat_ws("&", canonical_params), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


def build_site_rules(rules: DataFrame) -> DataFrame:
    """Build site-level rules from rows of `host`, `path` and `verdict`.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. A null path matches
    every path. Rows without a host, or with a verdict other than `allow` or `block`, are dropped.
    """
    host = _ascii_lower(sanitize_text("host"))
    path = sanitize_text("path")
    return rules.filter((host != "") & col("verdict").isin(ALLOW, BLOCK)).select(
        concat(host, lit("?"), path).alias("key"),
        concat(host, path).alias("rule"),
        "verdict",
        size(split(host, r"\.")).alias("n_labels"),
        F.length(path).alias("path_length"),
    )


def build_url_rules(
    urls: DataFrame, verdict: str = BLOCK, url_col: str = "url"
) -> DataFrame:
    """Build rules that each match a single page by its canonical URL. URLs without a host are dropped."""
    canonical_urls = urls.select(
        canonical_url(sanitize_text(url_col)).alias("rule")
    ).dropna()
    null_site_cols = [
        lit(None).cast("int").alias(name) for name in ("n_labels", "path_length")
    ]
    return canonical_urls.select(
        _page_key(col("rule")).alias("key"),
        "rule",
        lit(verdict).alias("verdict"),
        *null_site_cols,
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    unlisted: str = ALLOW,
    bits_per_key: float = 16,
    max_filter_bytes: int = 64 * 2**20,
    url_col: str = "url",
) -> DataFrame:
    """Add `host`, `path`, `rule` (the best matching rule, or null) and `verdict` to every page.

    `rules` is any union of `build_site_rules` and `build_url_rules` outputs. Exact URL rules take precedence, then
    the longest site rule; ties go to the longer host and then to `block`. Unmatched pages get the `unlisted` verdict.

    Each URL is expanded into candidate join keys. Only keys that pass the Bloom filter are hash-joined with the
    rules, once per distinct key set; pages with no Bloom filter hits are never joined or shuffled.

    A URL that is null or lacks `://` has an empty host and path and matches nothing. The number of keys per URL is
    bounded by the rules' distinct host label counts and path lengths. Duplicate pages all get a verdict, and rules
    are deduplicated. Existing columns with the four output names are overwritten and all others are preserved.
    Either input may be empty.
    """
    rule_aggs = [
        first(name).alias(name) for name in ("rule", "n_labels", "path_length")
    ]
    rules = materialize(
        rules.groupBy("key").agg(F.max("verdict").alias("verdict"), *rule_aggs)
    )
    label_counts, path_lengths = rules.agg(
        collect_set("n_labels"), collect_set("path_length")
    ).first()
    bloom = BlockedBloomFilter(rules, bits_per_key, max_filter_bytes)

    url = sanitize_text(url_col)
    keys_col = unique_column_name(pages, "keys")
    hits_col = unique_column_name(pages, "hits")
    bloom_hits = zip_with(
        keys_col,
        bloom.might_contain(col(keys_col)),
        lambda key, is_hit: when(is_hit, key),
    )
    probed_pages = (
        pages.withColumns(
            {
                keys_col: _page_key(canonical_url(url)),
                "host": extract_host(url),
                "path": extract_path(url),
            }
        )
        .withColumn(
            keys_col,
            array_compact(
                array_append(_site_keys(label_counts, path_lengths), col(keys_col))
            ),
        )
        .withColumn(hits_col, array_compact(bloom_hits))
        .drop(keys_col, "rule", "verdict")
    )
    unmatched_pages = probed_pages.filter(size(hits_col) == 0)
    candidate_pages = probed_pages.filter(size(hits_col) > 0)

    candidate_keys = materialize(
        candidate_pages.select(hits_col).distinct()
    ).withColumn("key", explode(hits_col))
    precedence = struct(
        isnull("n_labels"), F.length("rule"), -col("path_length"), "verdict", "rule"
    )
    matches = lookup(candidate_keys, rules.hint("shuffle_hash"), ["key"], "inner")
    best_matches = (
        matches.groupBy(hits_col)
        .agg(F.max(precedence).alias("best"))
        .select(hits_col, "best.rule", "best.verdict")
    )

    annotated_pages = lookup(candidate_pages, best_matches, [hits_col]).unionByName(
        unmatched_pages, allowMissingColumns=True
    )
    return annotated_pages.withColumn(
        "verdict", coalesce("verdict", lit(unlisted))
    ).drop(hits_col)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _page_key(canonical: Column) -> Column:
    """Build a page's join key. Hosts never contain `#` or `?`, so page keys cannot collide with site keys."""
    return concat(lit("#"), canonical)


def _site_keys(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Build a join key for each `host` suffix and `path` prefix pair, using only lengths that occur in the rules."""
    labels = split("host", r"\.")
    counts = F.filter(
        lit(sorted(label_counts)).cast("array<int>"),
        lambda count: count <= size(labels),
    )
    lengths = F.filter(
        lit(sorted(path_lengths)).cast("array<int>"),
        lambda length: length <= F.length("path"),
    )

    def build_domain_keys(domain: Column) -> Column:
        return transform(
            lengths, lambda length: concat(domain, lit("?"), left("path", length))
        )

    domains = transform(
        counts, lambda count: concat_ws(".", F.slice(labels, -count, count))
    )
    return flatten(transform(domains, build_domain_keys))
