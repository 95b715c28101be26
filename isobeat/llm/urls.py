"""Column expressions for parsing URLs and extracting canonical and redirect links from HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    greatest,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    size,
    split,
    substr,
    substring_index,
    transform,
    trim,
    when,
)

from isobeat.llm.text import lowercase_ascii, text_or_empty

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
TRACKING_PARAMETER_PATTERN = r"(?i)(?<=[?&])(?:utm_\w+|fbclid|gclid)=[^&]*&?"
# Comments and scripts match outside the capture group, so any tags inside them are skipped.
HEAD_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)


def extract_host(url: Column | str) -> Column:
    """Return the lowercased text after the first ``://`` up to ``/``, ``?`` or ``#``, or ``""``."""
    return lowercase_ascii(regexp_extract(text_or_empty(url), HOST_AND_PATH_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Return the text after the host up to ``?`` or ``#``, or ``""`` if there is no ``://``."""
    return regexp_extract(text_or_empty(url), HOST_AND_PATH_PATTERN, 2)


def normalize_url(url: Column) -> Column:
    """Normalize an HTTP(S) URL by server and browser conventions. Return null for other input.

    Force https, lowercase the host, and strip trailing slashes, tracking parameters and fragments.
    """
    query = regexp_replace(
        regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1), TRACKING_PARAMETER_PATTERN, ""
    )
    path = rtrim(extract_path(url), lit("/"))
    query = rtrim(query, lit("?&"))
    normalized = concat(lit("https://"), extract_host(url), path, query)
    return when(url.rlike(r"(?i)^https?://[^/?#]"), normalized)


def extract_declared_links(html: Column | str) -> Column:
    """Return the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_reference(tag: Column) -> Column:
        is_canonical = tag.rlike(r"(?i)^link") & _extract_attribute(tag, "rel").rlike(
            r"(?i)\bcanonical\b"
        )
        is_refresh = tag.rlike(r"(?i)^meta") & (
            lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        )
        refresh_target = regexp_extract(
            _extract_attribute(tag, "content"), r"""(?i)url\s*=\s*['"]?([^'"]*)""", 1
        )
        reference = when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, refresh_target
        )
        return replace(trim(reference), lit("&amp;"), lit("&"))

    tags = regexp_extract_all(text_or_empty(html), lit(HEAD_TAG_PATTERN), 1)
    return F.filter(
        transform(tags, extract_reference), lambda reference: reference != ""
    )


def resolve(base_url: Column, reference: Column) -> Column:
    """Resolve ``reference`` against ``base_url``, returning null if it cannot be resolved."""
    origin = nullif(regexp_extract(base_url, r"^[^/?#]*://[^/?#]*", 0), lit(""))
    reference_path = regexp_extract(reference, r"^[^?#]*", 0)
    base_dir = regexp_extract(extract_path(base_url), r"(?s)^(.*)/", 1)
    path = (
        when(reference_path == "", extract_path(base_url))
        .when(reference_path.startswith("/"), reference_path)
        .otherwise(concat(base_dir, lit("/"), reference_path))
    )
    resolved_url = concat(
        origin,
        _remove_dot_segments(path),
        substr(reference, length(reference_path) + 1),
    )
    scheme = substring_index(origin, "//", 1)
    return (
        when(reference.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), concat(scheme, reference))
        .otherwise(resolved_url)
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*|'[^']*|\S*)""", 1)
    return regexp_replace(value, r"""^["']""", "")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        appended = concat(acc, array(segment))
        return (
            when(segment == "..", parent).when(segment == ".", acc).otherwise(appended)
        )

    segments = split(regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    return array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
