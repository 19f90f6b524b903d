"""Classify URLs using a small set of host rules and an arbitrarily large blocklist."""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    rtrim,
    shiftright,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from obsgrid.llm.frames import (
    ascii_lower,
    left_join_as_struct,
    with_temp_column,
    with_result_columns,
)
from obsgrid.session import checkpoint

ALLOW, BLOCK = "allow", "block"

# A Bloom filter block is one cache line of eight 64-bit words. A URL sets one bit in each word.
_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK

_HOST_PATTERN = r"://([^/?#]*)"
_PATH_PATTERN = r"://[^/?#]*([^?#]*)"
_QUERY_PATTERN = r"://[^?#]*(?:\?([^#]*))?"
# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"^(utm_[^=]*|gclid|fbclid|msclkid)(=|\z)"


class Rule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    bits_per_url: int = 16,
    max_filter_bytes: int = 32 << 20,
) -> DataFrame:
    """Add the `host` and `path` of `url`, the matching `rule`, a `listed` blocklist flag, and the `verdict`.

    The longest matching rule takes precedence, with ties going to the first. If no rule matches, a URL is
    blocked when its canonical form equals that of a `url` in `blocklist`, and allowed otherwise. A URL that
    is null or lacks `://` has an empty host and path and is allowed. Such URLs are ignored in the blocklist,
    as are duplicates. Duplicate pages get the same verdict, and an empty blocklist blocks nothing.

    Pages are pre-filtered with a broadcast blocked Bloom filter (Putze et al., 2007) of the blocklist, at
    most `max_filter_bytes` in size. Only possible matches are shuffled for an exact join with the blocklist,
    so an undersized filter slows the job but never changes a verdict.
    """
    blocked_urls = (
        blocklist.select(canonical_url(col("url")).alias("canonical"))
        .dropna()
        .distinct()
    )
    blocked_urls = checkpoint(blocked_urls)
    n_blocks = max(
        1, min(blocked_urls.count() * bits_per_url, max_filter_bytes * 8) // _BLOCK_BITS
    )

    df, canonical = with_temp_column(pages, canonical_url(col("url")))
    df, is_candidate = probe_bloom_filter(
        df, canonical, build_bloom_filter(blocked_urls, n_blocks), n_blocks
    )
    candidates, blocklist_entry = left_join_as_struct(
        df.filter(is_candidate), canonical, blocked_urls.hint("shuffle_hash")
    )
    checked_candidates = with_result_columns(
        candidates, pages, {"listed": blocklist_entry.isNotNull()}
    )
    non_candidates = with_result_columns(
        df.filter(~is_candidate), pages, {"listed": lit(False)}
    )

    df, host = with_temp_column(
        checked_candidates.union(non_candidates), url_host(col("url"))
    )
    df, path = with_temp_column(df, url_path(col("url")))
    df, rule = with_temp_column(df, _longest_matching_rule(host, path, rules))
    result_columns = {
        "host": host,
        "path": path,
        "rule": rule["name"],
        "verdict": coalesce(
            rule["verdict"], when(col("listed"), BLOCK).otherwise(ALLOW)
        ),
        "listed": col("listed"),
    }
    return with_result_columns(df, pages, result_columns)


def url_host(url: Column) -> Column:
    """Extract the host: the text after the first `://` up to `/`, `?` or `#`, with A-Z lower-cased."""
    return ascii_lower(_extract_url_part(url, _HOST_PATTERN))


def url_path(url: Column) -> Column:
    """Extract the path: the text after the host up to `?` or `#`."""
    return _extract_url_part(url, _PATH_PATTERN)


def canonical_url(url: Column) -> Column:
    """Normalise a URL to its canonical form, or return null if it has no host.

    Drops the scheme, user info, `www.`, default ports, trailing dots and slashes, tracking parameters and the
    fragment. The host is lower-cased and the remaining query parameters are sorted.
    """
    host = regexp_replace(
        lower(_extract_url_part(url, _HOST_PATTERN)),
        r"^([^@]*@)?(www\.)?|\.?(:80|:443)?\z",
        "",
    )
    path = rtrim(url_path(url), lit("/"))
    query_params = F.filter(
        split(_extract_url_part(url, _QUERY_PATTERN), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(query_params), "&"), lit(""))
    return when(
        _extract_url_part(url, _HOST_PATTERN) != "",
        concat_ws("?", concat(host, path), query),
    )


def build_bloom_filter(keys: DataFrame, n_blocks: int) -> DataFrame:
    """Build a Bloom filter from a single-column DataFrame, with one row of `words` per non-empty `block`."""
    hashed_keys = keys.select(*_bloom_hashes(keys[0], n_blocks))
    words = array(*(bit_or(mask) for mask in _bit_masks(col("pattern"))))
    return checkpoint(hashed_keys.groupBy("block").agg(words.alias("words")))


def probe_bloom_filter(
    df: DataFrame, key: Column, bloom_filter: DataFrame, n_blocks: int
) -> tuple[DataFrame, Column]:
    """Return `df` joined to the filter, and a membership predicate with few false positives and no false negatives."""
    block, pattern = _bloom_hashes(key, n_blocks)
    df, pattern = with_temp_column(df, pattern)
    df, matched_block = left_join_as_struct(df, block, broadcast(bloom_filter))
    bit_checks = (
        matched_block["words"][word_index].bitwiseAND(mask) != 0
        for word_index, mask in enumerate(_bit_masks(pattern))
    )
    return df, coalesce(reduce(and_, bit_checks, key.isNotNull()), lit(False))


def _bloom_hashes(key: Column, n_blocks: int) -> tuple[Column, Column]:
    return pmod(xxhash64(key), lit(n_blocks)).alias("block"), xxhash64(
        lit(1), key
    ).alias("pattern")


def _bit_masks(pattern: Column) -> list[Column]:
    bit_positions = (
        shiftright(pattern, 6 * word_index).bitwiseAND(63).cast("int")
        for word_index in range(_WORDS_PER_BLOCK)
    )
    return [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    ]


def _extract_url_part(url: Column, pattern: str) -> Column:
    return coalesce(regexp_extract(url, pattern, 1), lit(""))


def _longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    cases = []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        if rule.verdict not in (ALLOW, BLOCK) or not rule.host:
            raise ValueError(
                f"a rule needs a host and the verdict {ALLOW} or {BLOCK}: {rule}"
            )
        domain = rule.host.lower()
        is_match = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
            rule.path
        )
        rule_struct = struct(
            lit(domain + rule.path).alias("name"), lit(rule.verdict).alias("verdict")
        )
        cases.append(when(is_match, rule_struct))
    return coalesce(*cases, lit(None).cast("struct<name: string, verdict: string>"))
