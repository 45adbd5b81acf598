"""Verdicts on URLs from a list of hosts, folders and pages.

An entry is a host and a path, such as ``example.com/en/``. It fits its host and
all subdomains. A path that ends in a slash is a folder and fits all below it;
any other path fits itself alone. Each URL therefore has few possible entries,
and a blocked Bloom filter of the list tells most URLs apart from it without a
shuffle. Only possible hits are joined with the list, which removes false ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectpanel.llm.bloom import bloom_filter, mark_possible
from effectpanel.llm.stored import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without ``://``."""
    start = F.locate("://", url)
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(
    pages: DataFrame, listed: DataFrame, url_col: str = "url", otherwise: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``listed`` has ``entry`` and ``verdict``; the longest entry that fits a URL
    decides. Where none fits, as for null URLs, ``rule`` is null and the verdict
    is ``otherwise``. An entry listed with several verdicts has the alphabetically
    last of them. All other columns and rows stay; columns already called like the
    four are replaced.
    """
    names = ["host", "path", "rule", "verdict"]
    own = pages.drop(*names)
    host, path = host_and_path(F.col(url_col))
    judged = own.select("*", host.alias("host"), path.alias("path"))
    entries = _entries(listed)

    # The numbers of host labels and path parts that listed entries have; one row, bounded by the longest entry.
    depths = entries.agg(
        F.collect_set(F.size(F.split(F.substring_index("entry", "/", 1), r"\."))).alias("labels"),
        F.collect_set(F.size(F.split("entry", "/")) - 1).alias("parts"),
    )
    addresses = judged.select("host", "path").distinct().join(F.broadcast(depths), how="cross")
    possible = addresses.select("host", "path", F.explode(_keys()).alias("entry"))
    hits = mark_possible(possible, "entry", bloom_filter(entries)).filter("possible")
    best = F.max_by(F.struct("entry", "verdict"), F.struct(F.length("entry"), "entry"))
    found = (
        hits.select("host", "path", "entry")
        .join(entries, "entry")
        .groupBy("host", "path")
        .agg(best.alias("best"))
        .select("host", "path", F.col("best.entry").alias("rule"), "best.verdict")
    )
    out = judged.join(stored(found, "url-rules"), ["host", "path"], "left")
    return out.select(
        *[F.col(f"`{c}`") for c in own.columns],
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.lit(otherwise)).alias("verdict"),
    )


def _entries(listed: DataFrame) -> DataFrame:
    """Each entry once."""
    return (
        listed.filter("entry IS NOT NULL AND verdict IS NOT NULL")
        .groupBy("entry")
        .agg(F.max("verdict").alias("verdict"))
    )


def _keys() -> Column:
    """The entries that would fit a host and path, of lengths that the list has."""
    hosts = F.transform(
        F.filter("labels", lambda n: n <= F.size(F.split("host", r"\."))),
        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
    )
    slashes = F.size(F.split("path", "/")) - 1
    folders = F.transform(
        F.filter("parts", lambda n: (n > 0) & (n <= slashes)), lambda n: F.concat(F.call_function("substring_index", F.col("path"), F.lit("/"), n), F.lit("/"))
    )
    paths = F.array_distinct(F.concat(folders, F.array("path")))
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))
