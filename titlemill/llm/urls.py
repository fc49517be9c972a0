"""Classify URLs against allow and block rules using sort-merge range joins, which scale to as many rules as URLs.

With its labels reversed, a host is a prefix of all its subdomains, and all keys sharing a prefix form an interval.
These intervals are either nested or disjoint, so a sweep over the sorted keys can track the open ones on a stack.

The first sweep finds the rule hosts that match each URL. The second, over host and path, finds the longest matching
rule for each of those hosts.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    desc,
    element_at,
    explode,
    inline,
    isnotnull,
    last,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    split,
    stack,
    struct,
    substring_index,
    when,
    xxhash64,
)

from titlemill.llm.columns import ascii_lower, unwrap_row
from titlemill.operators.skew import Slicing, lookup_join
from titlemill.sources.scratch import materialize, materialized

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# This byte never occurs in UTF-8, so appending it to a prefix gives an upper bound for all keys with that prefix.
_UPPER_BOUND_SUFFIX = b"\xff"
_OPEN, _POINT, _CLOSE = 1, 0, -1


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small collection of ``(verdict, host, path)`` rules."""
    rule_array = array(*[struct(*map(lit, rule)) for rule in rules])
    return spark.range(1, numPartitions=1).select(
        inline(
            rule_array.cast(
                "array<struct<verdict: string, host: string, path: string>>"
            )
        )
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, normalize: bool = False
) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, the deciding ``rule``, like ``example.net/en/``, and the ``verdict``.

    The host follows the first ``://`` up to a ``/``, ``?`` or ``#``, with A to Z in lower case; the path then runs up
    to a ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``. A rule fits its host and all subdomains, if the URL's
    path starts with its own. The longest rule wins, then the longer host, then block over allow. Where none fits, the
    rule is null and the verdict is ``default``. A rule's null path is empty, and a rule without a host or a verdict
    is ignored. Every page is returned, repeated ones too.

    :param normalize: keeps other spellings of an address from slipping past its rule. The host loses any login, port
        and final dot, an empty path becomes ``/``, and repeated slashes and ``.`` segments are dropped.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_PATH_PATTERN, group)
        for group in (1, 2)
    )
    if normalize:
        host, path = _normalize_host_and_path(host, path)
    parsed = pages.select(
        struct("*").alias("row"), ascii_lower(host).alias("host"), path.alias("path")
    )
    parsed = materialize(
        parsed.withColumn("tie", monotonically_increasing_id()), "pages"
    )
    classified_df = lookup_join(
        parsed, _decisions(parsed, rules), ["host", "path"], spread_by="tie", how="left"
    )
    return unwrap_row(
        classified_df.fillna({"verdict": default}), ["host", "path", "rule", "verdict"]
    )


def _normalize_host_and_path(host: Column, path: Column) -> tuple[Column, Column]:
    hostname = regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")
    path_or_root = when((host != "") & (path == ""), "/").otherwise(path)
    return hostname, regexp_replace(
        regexp_replace(path_or_root, r"(?<=/)\.(?=/|\z)", ""), "/{2,}", "/"
    )


@materialized
def _decisions(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``verdict`` for each distinct matched ``host`` and ``path``."""
    urls_df = materialize(parsed.select("host", "path").distinct(), "targets")
    rules = materialize(_deduplicate_rules(rules), "rules")

    host_prefixes_df = rules.select(
        _host_key("host").alias("key"), col("host").alias("value")
    ).distinct()
    host_matches_df = match_prefixes(
        urls_df.withColumn("key", _host_key("host")), host_prefixes_df
    )
    host_matches_df = materialize(
        host_matches_df.select("host", "path", explode("stack").alias("rule_host")),
        "covered",
    )

    rule_name = concat("host", "path").alias("rule")
    precedence = struct(
        length(rule_name).alias("length"),
        length("host").alias("host_length"),
        rule_name,
        "verdict",
    )
    path_prefixes_df = rules.select(
        _path_key("host").alias("key"), precedence.alias("value")
    )
    path_matches_df = match_prefixes(
        host_matches_df.withColumn("key", _path_key("rule_host")), path_prefixes_df
    )
    best_matches_df = path_matches_df.groupBy("host", "path").agg(
        F.max(element_at("stack", -1)).alias("best")
    )
    return best_matches_df.select("host", "path", "best.rule", "best.verdict")


def match_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the points whose ``key`` starts with any prefix's ``key``, with a ``stack`` of each match's ``value``.

    The stack is ordered shortest prefix first. Prefixes must be distinct. Keys are range-partitioned into equal-sized
    slices, splitting hot keys if needed, and each prefix interval is replicated to every slice it overlaps.
    """
    key = col("key").cast("binary")
    sort_cols = ["key", "tie"]
    point = struct("*").dropFields("key").alias("point")
    points = points.select(key, xxhash64(*points.columns).alias("tie"), point)
    prefixes = prefixes.select(key, lit(-(1 << 63)).alias("tie"), "value")
    slice_number = Slicing.for_cluster(
        points.select(sort_cols).union(prefixes.select(sort_cols)), sort_cols
    ).slice_number()

    intervals_df = prefixes.withColumns(
        {
            "start": key,
            "first": slice_number,
            "key": concat(key, lit(_UPPER_BOUND_SUFFIX)),
        }
    )
    events = intervals_df.withColumn(
        "slice", explode(sequence("first", slice_number))
    ).select(
        "slice",
        stack(lit(2), "start", lit(_OPEN), "key", lit(_CLOSE)).alias("key", "step"),
        "value",
    )
    return _sweep_prefix_events(
        points.select(
            slice_number.alias("slice"), "key", lit(_POINT).alias("step"), "point"
        ),
        events,
    )


def _sweep_prefix_events(points: DataFrame, events: DataFrame) -> DataFrame:
    """Build each point's prefix stack. Depth is the running sum of ``step``, and each level holds its last pushed value."""
    running_window = (
        Window.partitionBy("slice")
        .orderBy("key", desc("step"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    step, depth = col("step"), col("depth")
    running_sum = F.sum(step).over(running_window).cast("int")
    (max_depth,) = events.withColumn("depth", running_sum).agg(F.max(depth)).first()
    pushed_values = [
        when((step == _OPEN) & (depth == level + 1), col("value"))
        for level in range(max_depth or 1)
    ]
    levels = array(
        *[last(value, ignorenulls=True).over(running_window) for value in pushed_values]
    )
    return (
        points.unionByName(events, allowMissingColumns=True)
        .withColumn("depth", running_sum)
        .withColumn("stack", F.slice(levels, 1, depth))
        .filter((step == _POINT) & (depth > 0))
        .select("point.*", "stack")
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    complete_rules_df = rules.filter((col("host") != "") & isnotnull("verdict"))
    validated_verdict = when(
        col("verdict").isin(ALLOW, BLOCK), col("verdict")
    ).otherwise(raise_error(lit(f"A rule's verdict must be {ALLOW} or {BLOCK}")))
    keys = ascii_lower("host").alias("host"), coalesce("path", lit("")).alias("path")
    return complete_rules_df.groupBy(*keys).agg(
        F.max(validated_verdict).alias("verdict")
    )


def _host_key(host_col: str) -> Column:
    """Convert ``www.example.net`` to ``net/example/www/``. The trailing slash makes prefixes match whole labels only."""
    return concat(array_join(reverse(split(host_col, r"\.")), "/"), lit("/"))


def _path_key(host_col: str) -> Column:
    """Concatenate the host key and path with a ``?`` separator, which cannot occur in either."""
    return concat(_host_key(host_col), lit("?"), "path")
