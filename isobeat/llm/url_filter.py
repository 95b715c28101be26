"""Allow or block pages using URL rules, and propagate blocks to the aliases of blocked URLs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    isnotnull,
    least,
    left,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from isobeat.llm.distributed import connected_components, look_up
from isobeat.llm.rows import pack_rows, unpack_rows
from isobeat.llm.text import lowercase_ascii, text_or_empty
from isobeat.llm.urls import (
    extract_declared_links,
    extract_host,
    extract_path,
    resolve,
    normalize_url,
)
from isobeat.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
RESULT_COLUMNS = ("host", "path", "rule", "verdict", "alias_group", "blocked_alias")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``action`` for each distinct matched ``url``.

    A rule has an ``action``, a ``host`` and a ``path``. It matches URLs on that host or any subdomain
    by path prefix; a null path is treated as empty. Allow rules take precedence on equal length.
    Rules with no host or an unknown action are ignored.

    Both joins are equi-joins, so they scale to any number of pages and rules per host.
    """
    valid_rules = rules.filter(col("action").isin(ALLOW, BLOCK) & (col("host") != ""))
    rule_keys = lowercase_ascii("host").alias("host"), text_or_empty("path").alias(
        "path"
    )
    rules = materialize(
        valid_rules.groupBy(*rule_keys).agg(F.min("action").alias("action"))
    )
    path_lengths = rules.groupBy("host").agg(
        collect_set(F.length("path")).alias("lengths")
    )
    host_depth = size(split("host", r"\."))
    max_host_depth = rules.agg(F.max(host_depth)).first()[0] or 1

    depths = sequence(lit(1), least(host_depth, lit(max_host_depth)))
    suffixes = transform(
        depths,
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )
    parsed = urls.select(
        "url", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    host_matches = look_up(
        parsed.withColumn("host", explode(suffixes)), materialize(path_lengths), "host"
    )
    prefix_lengths = F.filter("lengths", lambda length: length <= F.length("path"))
    prefixes = explode(
        transform(prefix_lengths, lambda length: left(col("path"), length))
    )
    matches = look_up(
        host_matches.select("url", "host", prefixes.alias("path")),
        rules,
        "host",
        "path",
    )

    rule = concat("host", "path")
    precedence = struct(
        F.length(rule),
        col("action") == ALLOW,
        F.length("host"),
        rule.alias("rule"),
        "action",
    )
    best_matches = matches.groupBy("url").agg(F.max(precedence).alias("best"))
    return best_matches.select("url", "best.rule", "best.action")


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return ``url`` and ``target`` for each canonical link and meta refresh in ``html``."""
    raw_links = pages.select(
        "url", explode(extract_declared_links("html")).alias("reference")
    )
    return raw_links.select(
        "url", resolve(col("url"), col("reference")).alias("target")
    )


def classify_pages(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each page.

    URLs are aliases if they are in the same connected component of the undirected link graph. Edges
    come from crawler ``redirects`` (``url``, ``target``), ``extract_page_links``, and pairing each
    URL with its ``normalize_url`` result. ``alias_group`` is the smallest URL in the component.

    A page that matches a rule gets that rule's action, so an explicit allow is never overridden.
    Other pages are blocked if a rule blocks any of their aliases, crawled or not, and allowed
    otherwise. ``blocked_alias`` is the smallest such alias. A null URL has no host, rule or alias,
    and pages with the same URL get the same verdict. Null or empty ``html`` has no links, and long
    HTML is scanned in full. Result columns overwrite input columns of the same name, other columns
    pass through, and empty input produces empty output.
    """
    links = extract_page_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    links = materialize(
        links.filter((col("url") != "") & (col("target") != "")).distinct()
    )
    linked_urls = links.select(explode(array("url", "target")).alias("url"))
    urls = materialize(
        pages.select(col("url").cast("string")).union(linked_urls).distinct()
    )

    normalization_links = urls.select("url", normalize_url(col("url")).alias("target"))
    alias_groups = connected_components(links.unionByName(normalization_links)).toDF(
        "url", "alias_group"
    )
    annotated_urls = materialize(
        urls.join(match_rules(urls, rules), "url", "left")
        .join(alias_groups, "url", "left")
        .withColumn("alias_group", coalesce("alias_group", "url"))
    )
    blocked_groups = annotated_urls.filter(col("action") == BLOCK).groupBy(
        "alias_group"
    )
    blocked_groups = materialize(
        blocked_groups.agg(F.min("url").alias("blocked_alias"))
    )

    packed = pack_rows(pages, url=col("url"), page_id=col("page_id"))
    classified = look_up(
        packed,
        _resolve_verdicts(annotated_urls, blocked_groups),
        "url",
        salt=col("page_id"),
    )
    return unpack_rows(
        classified.withColumns(
            {"host": extract_host("url"), "path": extract_path("url")}
        ),
        *RESULT_COLUMNS
    )


def _resolve_verdicts(
    annotated_urls: DataFrame, blocked_groups: DataFrame
) -> DataFrame:
    alias_verdict = when(isnotnull("blocked_alias"), BLOCK).otherwise(ALLOW)
    joined = look_up(annotated_urls, blocked_groups, "alias_group", how="left")
    return materialize(
        joined.withColumn("verdict", coalesce("action", alias_verdict)).drop("action")
    )
