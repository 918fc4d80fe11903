"""Filter captured pages against a blocklist as of each page's fetch time, using only DataFrame operations.

A blocklist is a change log of timestamped entries with these columns:

- ``pattern``: a host (also matches subdomains) with an optional path (also matches subpaths)
- ``action``: ``block``, ``allow`` (an exception to a broader pattern) or ``remove`` (delisted)
- ``category``: the reason for the listing
- ``listed_at`` and a nullable ``expires_at``

Entries are converted to validity intervals. For each pattern that matches its URL, a capture is
joined to the latest interval starting at or before its fetch time. This as-of join unions both sides
into one timeline per pattern, so it costs one sort regardless of how often a pattern's listing changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklens.llm.frames import attach, scratch_tables, store, unique_column_name
from docklens.llm.timelines import add_position_and_previous

# In ascending order of precedence, which breaks ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

# Optional scheme and user info, host (hostname or bracketed IPv6 address), optional port and path.
_URL_PATTERN = (
    r"^\s*+(?:(?:[a-z][a-z0-9+.-]*+:)?//(?:[^/?#]*@)?)?+"
    r"(\[[0-9a-f:.]+\]|[^\s/?#:@]{1,254})"
    r"(?::\d*)?(?:(/[^?#]*)|[?#]|\s*$)"
)
_IP_ADDRESS_PATTERN = r"^(\[.*|[0-9.]+)$"
_MIN_DATE = "0001-01-01"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return validity intervals with ``pattern``, ``action``, ``category``, ``valid_from`` and ``valid_to``.

    An entry is valid from ``listed_at`` (inclusive) until it expires or the pattern's next entry starts.
    A null ``valid_to`` is open-ended, and an undated entry starts at the minimum date. Timestamp ties
    are broken by action precedence, then latest expiry, then the category that sorts last.
    Entries are deduplicated, and those with no host or an unknown action are dropped.
    """
    normalized = entries.select(
        F.concat(_extract_host("pattern"), F.rtrim(_path("pattern"), F.lit("/"))).alias(
            "pattern"
        ),
        F.lower(F.trim("action")).alias("action"),
        "category",
        F.coalesce(
            _to_timestamp_ntz(F.col("listed_at")), _to_timestamp_ntz(F.lit(_MIN_DATE))
        ).alias("valid_from"),
        _to_timestamp_ntz(F.col("expires_at")).alias("expires_at"),
    ).filter(F.col("pattern").isNotNull() & F.col("action").isin(*ACTIONS))
    precedence = F.array_position(F.lit(list(ACTIONS)), F.col("action"))
    latest_first = [
        F.desc("valid_from"),
        F.desc(precedence),
        F.desc_nulls_first("expires_at"),
        F.desc("category"),
    ]
    return (
        add_position_and_previous(
            normalized, "pattern", latest_first, F.col("valid_from")
        )
        .select(
            "pattern",
            "action",
            "category",
            "valid_from",
            F.least("previous", "expires_at").alias("valid_to"),
        )
        .filter("action != 'remove' and (valid_to is null or valid_to > valid_from)")
    )


def screen_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a blocklist verdict to each row of ``captures``, based on its ``url`` and ``fetched_at``.

    Among the matching entries valid at fetch time, the longest host takes precedence, then the longest
    path. Matching ignores case, scheme, user info, port, query and fragment. Adds ``host``; the matched
    ``pattern`` with its ``category`` and ``listed_at``; ``verdict`` (``blocked``, ``allowed``,
    ``unlisted`` or ``malformed``); and ``kept``, which is true for ``allowed`` and ``unlisted``.

    A URL is malformed if it is null, empty or has no host. There is no URL length limit. A capture
    with a null fetch time matches only open-ended intervals. Duplicate rows get the same verdict.
    """
    request = F.struct(
        F.col("url").alias("url"), _to_timestamp_ntz(F.col("fetched_at")).alias("at")
    )
    with scratch_tables(captures.sparkSession) as materialize:
        intervals = materialize(build_validity_intervals(entries))
        patterns = materialize(
            intervals.groupBy("pattern").agg(F.min("valid_from").alias("first_listed"))
        )
        max_depth = (
            patterns.agg(F.max(F.regexp_count("pattern", F.lit("/")))).first()[0] or 0
        )

        candidates = _expand_candidate_patterns(
            captures.select(request.alias("request")).distinct(), max_depth
        )
        lookups = materialize(
            attach(candidates, F.col("pattern"), patterns, "inner", salt_by="request")
        )
        matched_rules = store(_select_most_specific_rules(lookups, intervals))

    rule_col = unique_column_name(captures, "ruling")
    action = F.col(rule_col)["action"]
    host = _extract_host("url")
    verdict = (
        F.when(host.isNull(), "malformed")
        .when(action == "block", "blocked")
        .when(action == "allow", "allowed")
    )
    columns = {
        "host": host,
        "pattern": F.col(rule_col)["pattern"],
        "category": F.col(rule_col)["category"],
        "listed_at": F.col(rule_col)["valid_from"],
        "verdict": verdict.otherwise("unlisted"),
        "kept": host.isNotNull() & ~action.eqNullSafe("block"),
    }
    return (
        attach(captures, request, matched_rules.toDF("request", rule_col))
        .withColumns(columns)
        .drop(rule_col)
    )


def _expand_candidate_patterns(requests: DataFrame, max_depth: int) -> DataFrame:
    """Explode each request into every host suffix combined with every path prefix of 0 to ``max_depth`` segments."""
    parts = requests.select(
        "request",
        _extract_host("request.url").alias("host"),
        _path("request.url").alias("path"),
    )
    num_labels = F.when(F.col("host").rlike(_IP_ADDRESS_PATTERN), 1).otherwise(
        F.regexp_count("host", F.lit(r"\.")) + 1
    )
    num_segments = F.least(F.regexp_count("path", F.lit("/")), F.lit(max_depth))
    pattern = F.expr(
        "concat(substring_index(host, '.', -labels), substring_index(path, '/', segments + 1))"
    )
    return (
        parts.withColumn("labels", F.explode(F.sequence(F.lit(1), num_labels)))
        .withColumn("segments", F.explode(F.sequence(F.lit(0), num_segments)))
        .select("request", pattern.alias("pattern"))
    )


def _select_most_specific_rules(lookups: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the most specific rule that is valid at each request's timestamp."""
    versions = intervals.select(
        "pattern", F.col("valid_from").alias("at"), F.struct("*").alias("interval")
    )
    requests = lookups.filter(
        "request.at is null or request.at >= first_listed"
    ).select("pattern", "request.at", "request")
    timeline = versions.unionByName(requests, allowMissingColumns=True)
    matched = add_position_and_previous(
        timeline,
        "pattern",
        [F.asc_nulls_last("at"), F.col("interval").isNull()],
        F.col("interval"),
    )
    active_rules = matched.filter(
        "request is not null and previous is not null"
    ).filter("previous.valid_to is null or at < previous.valid_to")
    specificity = F.struct(
        F.length(F.substring_index("pattern", "/", 1)), F.length("pattern")
    )
    return active_rules.groupBy("request").agg(
        F.max_by("previous", specificity).alias("ruling")
    )


def _extract_host(url_col: str) -> Column:
    return F.nullif(
        F.trim(F.regexp_extract(F.lower(url_col), _URL_PATTERN, 1), F.lit("*.")),
        F.lit(""),
    )


def _path(url_col: str) -> Column:
    return F.rtrim(F.regexp_extract(F.lower(url_col), _URL_PATTERN, 2))


def _to_timestamp_ntz(value: Column) -> Column:
    return value.cast("timestamp_ntz")
