"""Column expressions for parsing and normalizing URLs. All of them tolerate malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coldlake.llm.text import ascii_lower

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_SCHEME_PATTERN = r"\A[A-Za-z][A-Za-z0-9+.-]*:"

# Tracking parameters identify the traffic source, not the page.
_TRACKING_PARAM_PATTERN = r"(?i)\A(?:utm_[a-z]+|gclid|fbclid|msclkid)(?:=|\z)"


def url_host(url: Column) -> Column:
    """Extract the lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; else empty."""
    return ascii_lower(_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if there is no ``://``."""
    return _part(url, 2)


def address_of(url: Column) -> Column:
    """Normalize a URL so that equivalent URLs compare equal, or return null if it has no host.

    Removes the scheme, default port, ``www.``, trailing slashes, fragment and tracking parameters,
    and sorts the remaining query parameters.
    """
    host = F.regexp_replace(url_host(url), r"\Awww\.|:(?:80|443)\z", "")
    raw_params = F.split(_part(url, 3), "&")
    params = F.filter(
        raw_params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = F.nullif(F.array_join(F.sort_array(params), "&"), F.lit(""))
    return F.when(
        host != "",
        F.concat_ws("?", F.concat(host, F.rtrim(url_path(url), F.lit("/"))), query),
    )


def sort_key_of(url: Column) -> Column:
    """Build a SURT-style sort key such as ``org,example)/a?b``.

    A domain's pages and subdomains sort together. The key contains no whitespace and is empty if
    the URL has no host.
    """
    reversed_host = F.array_join(F.reverse(F.split(url_host(url), r"\.")), ",")
    path = F.coalesce(F.nullif(url_path(url), F.lit("")), F.lit("/"))
    key = F.concat_ws(
        "?",
        F.concat(reversed_host, F.lit(")"), path),
        F.nullif(_part(url, 3), F.lit("")),
    )
    return F.when(
        reversed_host != "", F.regexp_replace(key, r"[\x00-\x20]", "%20")
    ).otherwise("")


def resolve_url(reference: Column, base_url: Column) -> Column:
    """Resolve a link against ``base_url`` and return the absolute URL."""
    scheme = F.regexp_extract(base_url, _SCHEME_PATTERN, 0)
    base_path = url_path(base_url)
    reference_path = F.regexp_extract(reference, r"\A[^?#]*", 0)
    query_and_fragment = F.regexp_extract(reference, r"(?s)[?#].*", 0)
    base_dir = F.left(
        base_path, F.length(base_path) - F.length(F.substring_index(base_path, "/", -1))
    )
    merged_path = (
        F.when(reference_path == "", base_path)
        .when(reference_path.startswith("/"), reference_path)
        .otherwise(F.concat(base_dir, reference_path))
    )
    return (
        F.when(reference.rlike(_SCHEME_PATTERN), reference)
        .when(reference.startswith("//"), F.concat(scheme, reference))
        .otherwise(
            F.concat(
                scheme,
                F.lit("//"),
                _part(base_url, 1),
                _remove_dot_segments(merged_path),
                query_and_fragment,
            )
        )
    )


def _part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group_index), F.lit(""))


def _remove_dot_segments(path: Column) -> Column:
    """Resolve ``.`` and ``..`` segments and return an absolute path."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(acc, segment))

    segments = F.array_remove(F.split(F.ltrim(path, F.lit("/")), "/"), ".")
    resolved_segments = F.aggregate(
        segments, F.array().cast("array<string>"), apply_segment
    )
    return F.concat(F.lit("/"), F.array_join(resolved_segments, "/"))
