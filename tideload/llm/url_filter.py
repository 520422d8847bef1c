"""URL filters: each URL is expanded into host-suffix and path-prefix expressions, which are looked up by hash.

The join key is the first four bytes of an expression's SHA-256; the full digest then confirms a match. Candidates
are limited by the rules' label counts and path lengths, so their number does not grow with the URL. No Python runs
on executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideload.frames import with_columns_evaluated_once
from tideload.operators.joins import join_lookup

VERDICTS = ("allow", "block")
HASH_PREFIX_BYTES = 4

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def filter_urls(
    pages_df: DataFrame, rules_df: DataFrame, default: str = "allow"
) -> DataFrame:
    """Match each row's `url` against the rules and add `host`, `path`, `rule` and `verdict` columns.

    `rules_df` has `host`, `path` and `verdict` (allow or block), and may be of any size. A rule matches its host and
    all subdomains if its path is a prefix of the URL's path; an empty or null path matches every path. The longest
    rule takes precedence, then the one with the longer host, then block over allow. Rules without a host are ignored.

    The host is parsed after the first `://`, with A-Z lower-cased. If no rule matches the raw URL, `rule` is null
    and the verdict comes from the normalized URL: user info, port and the host's trailing dot are removed, and an
    empty path becomes `/`. URLs that are still unmatched get `default`, as do null URLs and those without `://`,
    whose host and path are empty. Duplicate URLs are looked up once and the result is joined back to every row.
    """
    rules_df = rules_df.select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    ).where(F.col("host") != "")
    max_labels, path_lengths, invalid_count = rules_df.agg(
        F.max(F.size(F.split("host", r"\."))),
        F.collect_set(F.length("path")),
        F.count("*") - F.count_if(F.col("verdict").isin(*VERDICTS)),
    ).first()
    if invalid_count or default not in VERDICTS:
        raise ValueError(f"A verdict must be one of {VERDICTS}")

    url = F.coalesce("url", F.lit(""))
    host = _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1))
    path = F.regexp_extract(url, _HOST_AND_PATH, 2)
    parsed_df = with_columns_evaluated_once(
        pages_df.drop("host", "path", "rule", "verdict"), host=host, path=path
    )

    candidates_df = _build_candidate_digests(
        parsed_df.select("host", "path").distinct(),
        max_labels or 1,
        path_lengths or [0],
    )
    matches_df = join_lookup(
        candidates_df,
        _group_rules_by_hash_prefix(rules_df),
        ["hash_prefix"],
        ["host", "path"],
    )
    matches_df = matches_df.select(
        "host", "path", "as_written", "digest", F.explode("rules").alias("hit")
    )
    confirmed_df = matches_df.where(F.col("digest") == F.col("hit.digest"))
    best_df = confirmed_df.groupBy("host", "path").agg(
        F.max(F.struct("as_written", "hit")).alias("best")
    )
    rule = F.when(F.col("best.as_written"), F.col("best.hit.rule")).alias("rule")
    joined_df = join_lookup(
        parsed_df,
        best_df.select("host", "path", rule, "best.hit.verdict"),
        ["host", "path"],
        ["url"],
    )
    return joined_df.select(
        parsed_df["*"], "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _digest(host: str, path: str) -> Column:
    """Return the SHA-256 digest of `host#path`. Hosts never contain `#`, so the concatenation is unambiguous."""
    return F.unhex(F.sha2(F.concat_ws("#", host, path), 256))


def _hash_prefix(digest: str) -> Column:
    return (
        F.conv(F.hex(F.substring(digest, 1, HASH_PREFIX_BYTES)), 16, 10)
        .cast("bigint")
        .alias("hash_prefix")
    )


def _group_rules_by_hash_prefix(rules_df: DataFrame) -> DataFrame:
    """Deduplicate rules and group them by `hash_prefix` into a `rules` array of structs that sort by precedence."""
    deduplicated_df = rules_df.groupBy("host", "path").agg(
        F.max("verdict").alias("verdict")
    )
    rule = F.struct(
        (F.length("host") + F.length("path")).alias("length"),
        F.length("host").alias("host_length"),
        "verdict",
        F.concat("host", "path").alias("rule"),
        "digest",
    )
    hashed_df = deduplicated_df.withColumn("digest", _digest("host", "path"))
    return hashed_df.groupBy(_hash_prefix("digest")).agg(
        F.collect_list(rule).alias("rules")
    )


def _build_candidate_digests(
    urls_df: DataFrame, max_labels: int, path_lengths: list[int]
) -> DataFrame:
    """Hash every host-suffix and path-prefix pair that could match a rule, for both raw and normalized URLs."""
    normalized_host = F.regexp_replace(
        F.substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", ""
    )
    normalized_path = F.coalesce(F.nullif("path", F.lit("")), F.lit("/"))
    raw_url = F.struct(
        F.col("host").alias("whole_host"), F.col("path").alias("whole_path")
    )
    normalized_url = F.struct(
        normalized_host.alias("whole_host"), normalized_path.alias("whole_path")
    )
    variants_df = urls_df.select(
        "host", "path", F.inline(F.array_distinct(F.array(raw_url, normalized_url)))
    )

    suffixes = F.array(
        *(
            F.substring_index("whole_host", ".", -num_labels)
            for num_labels in range(1, max_labels + 1)
        )
    )
    prefixes = F.transform(
        F.lit(sorted(path_lengths)), lambda length: F.left(F.col("whole_path"), length)
    )
    exploded_df = variants_df.withColumn(
        "suffix", F.explode(F.array_distinct(suffixes))
    )
    exploded_df = exploded_df.withColumn(
        "prefix", F.explode(F.array_distinct(prefixes))
    )
    is_raw_url = (F.col("whole_host") == F.col("host")) & (
        F.col("whole_path") == F.col("path")
    )
    hashed_df = with_columns_evaluated_once(
        exploded_df, as_written=is_raw_url, digest=_digest("suffix", "prefix")
    )
    return hashed_df.select(
        "host", "path", "as_written", "digest", _hash_prefix("digest")
    )
