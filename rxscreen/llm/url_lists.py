"""URL filtering against block and allow lists as they stood when each page was fetched.

A list entry has a ``list_name``, a ``pattern``, an ``action`` and the time ``effective_at``. A
pattern is a host, which covers its subdomains, and optionally a path, which covers what lies below
it: ``example.org`` or ``shop.example.org/en/offers``. The actions are ``block``, ``allow`` and
``remove``. Everything here is a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxscreen.functions.keys import unique_column_name
from rxscreen.llm.frames import materialize_and_clean_up, expand_struct
from rxscreen.operators.joins import join_lookup
from rxscreen.runtime import materialize

# In rising order of precedence among the entries of one pattern and list at the same instant.
ACTIONS = ("remove", "allow", "block")
URL_PARTS_PATTERN = r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"

# Times are microseconds. This one lies after every timestamp.
END_OF_TIME = 1 << 62
MICROS_PER_HOUR = 3_600_000_000
# The time slots of each level are 2 ** LEVEL_BITS times as long as those of the level below.
LEVEL_BITS = 4


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated entries into ``list_name``, ``pattern``, ``action``, ``since`` and ``until``.

    An entry holds from its own instant until just before the next one for its pattern and list;
    ``until`` is null if there is none. ``remove`` only ends an interval. Patterns are normalized
    like URLs, and repeated entries count once. Entries without a host, a time or a known action
    are ignored. A null ``list_name`` is the list named by the empty string.
    """
    precedence = F.array_position(F.lit(list(ACTIONS)), F.lower(F.trim("action")))
    host, path = _parse_host_and_path(F.col("pattern"))
    changes = entries.filter((host != "") & (precedence > 0)).select(
        F.coalesce(F.col("list_name").cast("string"), F.lit("")).alias("list_name"),
        F.concat_ws("/", host, path).alias("pattern"),
        F.col("effective_at").cast("timestamp").alias("since"),
        precedence.cast("int").alias("precedence"),
    )
    changes = (
        changes.dropna().groupBy("list_name", "pattern", "since").max("precedence")
    )
    changes = changes.withColumn(
        "hour", F.expr(f"unix_micros(since) DIV {MICROS_PER_HOUR}")
    )

    # A pattern's history is ordered hour by hour, so that no task has to sort all of it.
    history = ["list_name", "pattern"]
    hourly = ["list_name", "pattern", "hour"]
    hours = changes.groupBy(hourly).agg(F.min("since").alias("first"))
    next_hour = F.lead("first").over(Window.partitionBy(history).orderBy("hour"))
    changes = changes.join(hours.select(*hourly, next_hour.alias("next_hour")), hourly)
    same_hour = F.lead("since").over(Window.partitionBy(hourly).orderBy("since"))
    until = F.coalesce(same_hour, "next_hour")
    action = F.element_at(F.lit(list(ACTIONS)), F.col("max(precedence)"))
    intervals = changes.select(
        *history, action.alias("action"), "since", until.alias("until")
    )
    return intervals.filter("action != 'remove'")


def apply_url_lists(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Judge each ``url`` by the intervals that were active at its ``fetched_at``.

    Adds ``blocked``, and the ``list_name``, ``pattern``, ``action`` and ``listed_since`` of the
    deciding interval, which are null without one. The longest host decides, then the longest
    path, then ``block`` before ``allow``, then the last list by name. Hosts match whatever their
    case, port, user or closing dot; paths match by whole segments, with case.

    A capture without a time is judged by the lists' final state. One without a URL or host matches
    nothing. Repeated rows are kept and judged alike.
    Without intervals nothing is blocked. Long URLs, empty tables and other columns are treated
    as :mod:`rxscreen.llm` describes.
    """
    instant = unique_column_name(captures, "_instant")
    verdict = unique_column_name(captures, "_verdict")
    at = F.coalesce(
        F.unix_micros(F.col("fetched_at").cast("timestamp")), F.lit(END_OF_TIME - 1)
    )

    def steps() -> DataFrame:
        matches = _as_of_join(captures.select("url", at.alias("at")), intervals)
        host_length = F.length(F.substring_index("pattern", "/", 1))
        specificity = F.struct(host_length, F.length("pattern"))
        by_rank = F.struct(specificity, "action", "list_name", "pattern", "since")
        return matches.groupBy("url", F.col("at").alias(instant)).agg(
            F.max(by_rank).alias(verdict)
        )

    verdicts = materialize_and_clean_up(captures.sparkSession, steps)
    judged = join_lookup(captures.withColumn(instant, at), verdicts, ["url", instant])
    deciding = F.col(verdict)
    fields = F.struct(
        deciding["action"].eqNullSafe("block").alias("blocked"),
        *(deciding[name].alias(name) for name in ("list_name", "pattern", "action")),
        deciding["since"].alias("listed_since"),
    )
    return expand_struct(judged, fields).drop(instant, verdict)


def _as_of_join(visits: DataFrame, intervals: DataFrame) -> DataFrame:
    """Pair each ``url`` and instant ``at`` with the intervals that cover both.

    Joining on the pattern alone would pair all captures of a host with its whole history. So each
    interval is filed at the level whose slots are just longer than it, under the one or two slots
    that it touches. A list's intervals for a pattern never overlap, so a capture meets at most 17
    of them in each level that the pattern uses.
    """
    spans = intervals.selectExpr(
        "*",
        "unix_micros(since) AS first",
        f"coalesce(unix_micros(until), {END_OF_TIME}) - 1 AS last",
    )
    bits = (
        f"INT(least(ceil(length(bin(last - first)) / {LEVEL_BITS}) * {LEVEL_BITS}, 63))"
    )
    slots = "explode(sequence(shiftright(first, bits), shiftright(last, bits)))"
    filed = materialize(
        spans.withColumn("bits", F.expr(bits)).withColumn("slot", F.expr(slots))
    )
    levels = filed.groupBy("pattern").agg(F.collect_set("bits").alias("levels"))
    most_labels, most_segments = filed.agg(
        F.max(F.size(F.split(F.substring_index("pattern", "/", 1), r"\."))),
        F.max(F.size(F.split("pattern", "/")) - 1),
    ).first()

    patterns = _with_candidate_patterns(visits, most_labels or 1, most_segments or 0)
    probes = join_lookup(patterns, levels, ["pattern"], "inner", costly_facts=True)
    probes = probes.select("url", "at", "pattern", F.explode("levels").alias("bits"))
    probes = probes.withColumn("slot", F.expr("shiftright(at, bits)"))
    met = join_lookup(
        probes, filed, ["pattern", "bits", "slot"], "inner", costly_facts=True
    )
    return met.filter("at BETWEEN first AND last")


def _with_candidate_patterns(
    visits: DataFrame, most_labels: int, most_segments: int
) -> DataFrame:
    """Add each ``pattern`` that would cover ``url`` and is no deeper than the deepest listed."""
    host, path = _parse_host_and_path(F.col("url"))
    split = visits.withColumns({"labels": F.split(host, r"\."), "path": path})
    n_labels = f"explode(sequence(1, least(size(labels), {most_labels}))) AS n_labels"
    n_segments = (
        f"explode(sequence(0, least(size(path), {most_segments}))) AS n_segments"
    )
    suffix = "array_join(slice(labels, -n_labels, n_labels), '.')"
    pattern = F.expr(f"concat_ws('/', {suffix}, slice(path, 1, n_segments))")
    expanded = (
        split.dropna(subset="url").selectExpr("*", n_labels).selectExpr("*", n_segments)
    )
    return expanded.select(*visits.columns, pattern.alias("pattern"))


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case, and the non-empty segments of the path."""
    host = F.btrim(F.lower(F.regexp_extract(url, URL_PARTS_PATTERN, 1)), F.lit("."))
    return host, F.array_remove(
        F.split(F.rtrim(F.regexp_extract(url, URL_PARTS_PATTERN, 2)), "/"), ""
    )
