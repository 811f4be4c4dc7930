"""URL filtering with allow and block rules on hosts and paths, using only built-in Spark operators.

With its labels reversed, a host is a prefix of all its subdomains, and sorted keys that share a
prefix form an interval. Prefix intervals nest, so a sweep over rules and URLs in key order needs
only a stack of the active rules. One sweep finds the rule hosts matching each URL, and a second
finds the longest matching rule path under each host. Both sweeps are partitioned, so neither the
rules nor the URLs of a single host need to fit in one task.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.tables import columns_except, valid_utf8_column
from tallymill.operators.ordered import last_before, scan_in_order, sum_before
from tallymill.sources.scratch import stage

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
HOST_STRIP_PATTERN = r"(?s)^.*@|\.?(:[0-9]*)?\z"

# Sentinel bytes that never occur in UTF-8 and sort after every valid UTF-8 byte.
PATH_SEPARATOR, INTERVAL_END = b"\xfe", b"\xff"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    bare_hosts: bool = False,
    url_column: str = "url",
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the winning ``rule`` (its host plus path), and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches URLs on its host or any subdomain
    whose path starts with the rule's path. The longest rule wins, then the one with the longer host,
    then ``block`` over ``allow``. Unmatched URLs get the ``default`` verdict. Hosts are compared after
    ASCII lowercasing; ``bare_hosts`` also strips the URL's userinfo, port and trailing host dot.

    A URL that is null or lacks ``://`` has an empty host and path. In a rule, an empty host matches
    all hosts and a null or empty path matches all paths. Rules with a null host, or a verdict other
    than ``allow`` or ``block``, are ignored. Duplicate rows are kept, and output columns replace
    existing ones with the same names.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default verdict is {ALLOW} or {BLOCK}, not {default}")
    url = F.coalesce(valid_utf8_column(url_column), F.lit(""))
    host = _ascii_lower(F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1))
    path = F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2)
    if bare_hosts:
        host = F.regexp_replace(host, HOST_STRIP_PATTERN, "")
    passthrough_columns = columns_except(pages, "host", "path", "rule", "verdict")
    parsed = pages.select(*passthrough_columns, host.alias("host"), path.alias("path"))

    verdicts = stage(
        _resolve_rules(
            parsed.select("host", "path").distinct(), stage(_deduplicate_rules(rules))
        )
    )
    # The verdicts table grows with the URLs, so use a sort-merge join. AQE splits partitions skewed by a hot URL.
    joined = parsed.join(verdicts.hint("merge"), ["host", "path"], "left")
    return joined.select(
        *columns_except(parsed),
        "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )


def find_matching_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a ``stack`` column with the ``entry`` of every prefix of each point's binary ``key``, shortest first.

    ``prefixes`` must have one ``entry`` per ``key``. The stack height is a running sum over the
    interval endpoints, and each level holds the entry most recently pushed at that height.
    """
    end_key = F.concat("key", F.lit(INTERVAL_END)).alias("key")
    endpoints = F.array(
        F.struct("key", F.lit(1).alias("step"), "entry"),
        F.struct(end_key, F.lit(-1).alias("step"), F.lit(None).alias("entry")),
    )
    boundaries = stage(
        scan_in_order(
            prefixes.select(F.inline(endpoints)), [], ["key"], level=sum_before("step")
        )
    )
    levels = {
        f"level_{level}": last_before(F.when(F.col("level") == level, F.col("entry")))
        for level in range(boundaries.agg(F.max("level")).first()[0] or 1)
    }
    events = points.unionByName(boundaries, allowMissingColumns=True).withColumn(
        "is_point", F.col("step").isNull()
    )
    scanned = scan_in_order(
        events, [], ["key", "is_point"], height=sum_before("step"), **levels
    )
    stack = F.slice(F.array(*levels), F.lit(1), F.col("height").cast("int"))
    return scanned.filter("is_point").select(*points.columns, stack.alias("stack"))


def _resolve_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    rule_hosts = rules.selectExpr("host_key AS key", "host_key AS entry").distinct()
    host_stacks = find_matching_prefixes(
        urls.withColumn("key", _reversed_host_key(F.col("host"))), rule_hosts
    )
    host_matches = host_stacks.select(
        "host", "path", F.explode("stack").alias("host_key")
    )

    path_key = F.concat(
        "host_key", F.lit(PATH_SEPARATOR), F.col("path").cast("binary")
    ).alias("key")
    rule = F.concat("host", "path")
    ranked_entry = F.struct(
        F.length(rule), F.length("host"), rule.alias("rule"), "verdict"
    ).alias("entry")
    path_stacks = find_matching_prefixes(
        host_matches.select("host", "path", path_key),
        rules.select(path_key, ranked_entry),
    )
    path_matches = path_stacks.filter(F.size("stack") > 0)
    best_matches = path_matches.groupBy("host", "path").agg(
        F.max(F.element_at("stack", -1)).alias("best")
    )
    return best_matches.select("host", "path", "best.rule", "best.verdict")


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter(
        F.col("host").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)
    )
    host = _ascii_lower(valid_utf8_column("host"))
    path = F.coalesce(valid_utf8_column("path"), F.lit(""))
    by_host_and_path = valid_rules.groupBy(host.alias("host"), path.alias("path"))
    return by_host_and_path.agg(F.max("verdict").alias("verdict")).withColumn(
        "host_key", _reversed_host_key(F.col("host"))
    )


def _reversed_host_key(host: Column) -> Column:
    """``org.example.www.`` for ``www.example.org``. The last point keeps ``notexample.org`` out of its interval."""
    reversed_labels = F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")
    )
    return F.when(host == "", "").otherwise(reversed_labels).cast("binary")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
