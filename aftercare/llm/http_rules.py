"""Column expressions for URL canonicalization and HTTP cache revalidation (RFC 9110 and 9111)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hop-by-hop headers and headers that describe the stored body. A 304 response must not overwrite them.
PROTECTED_FIELDS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)

_URL_PATTERN = r"^[\s<]*([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#\s>]+)([^?#\s>]*)\??([^#\s>]*)"
_DEFAULT_PORT_PATTERN = r"^(http://.*):80$|^(https://.*):443$"
_TRACKING_PARAM_PATTERN = r"^(?i)(utm_[a-z]+|gclid|fbclid)(=|$)"


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if the input is not an absolute URL.

    Lowercases the scheme and host and sorts the query parameters. Strips angle brackets, user info,
    default ports, fragments and tracking parameters. An empty path becomes ``/``.
    """
    escaped = F.regexp_replace(F.btrim(url, F.lit(" \t\r\n")), " ", "%20")
    scheme, host, path, query = (
        F.regexp_extract(escaped, _URL_PATTERN, group) for group in range(1, 5)
    )
    origin = F.regexp_replace(
        F.lower(F.concat(scheme, F.lit("://"), host)), _DEFAULT_PORT_PATTERN, "$1$2"
    )
    params = F.sort_array(
        F.filter(
            F.split(query, "&"),
            lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
        )
    )
    full_url = F.concat(
        origin, F.regexp_replace(path, "^$", "/"), F.lit("?"), F.array_join(params, "&")
    )
    return F.when(scheme != "", F.regexp_replace(full_url, r"\?$", ""))


def header_value(headers: Column, name: str) -> Column:
    """Return the first value of the named header, or null if it is missing or empty."""
    return F.nullif(
        F.btrim(F.regexp_extract(headers, rf"(?im)^{name}:(.*)", 1), F.lit(" \t")),
        F.lit(""),
    )


def _fields(headers: Column) -> Column:
    """Split a header block into an array of field lines, unfolding continuation lines."""
    unfolded = F.regexp_replace(F.coalesce(headers, F.lit("")), r"\r?\n[ \t]+", " ")
    return F.regexp_extract_all(unfolded, F.lit(r"(?m)^[^\s:]+:[^\r\n]*"), 0)


def _header_name(field: Column) -> Column:
    return F.lower(F.substring_index(field, ":", 1))


def merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Upsert the headers of a 304 response into the stored headers, skipping protected and hop-by-hop fields."""
    hop_by_hop = F.split(
        F.lower(F.coalesce(header_value(new_headers, "connection"), F.lit(""))),
        r"\s*,\s*",
    )
    protected = F.concat(F.lit(list(PROTECTED_FIELDS)), hop_by_hop)

    def bind(value: Column, func) -> Column:
        """Return ``func(value)``, evaluating ``value`` once instead of once per array element."""
        return F.transform(F.array(value), func)[0]

    def drop_fields(fields: Column, names: Column) -> Column:
        return bind(
            names,
            lambda excluded: F.filter(
                fields, lambda field: ~F.array_contains(excluded, _header_name(field))
            ),
        )

    def upsert_fields(updates: Column) -> Column:
        return F.concat(
            drop_fields(_fields(stored_headers), F.transform(updates, _header_name)),
            updates,
        )

    return F.array_join(
        bind(drop_fields(_fields(new_headers), protected), upsert_fields), "\r\n"
    )


def validators_match(stored_headers: Column, new_headers: Column) -> Column:
    """Return whether the validators of a 304 response match a stored response.

    If the 304 has an ETag, it takes precedence: a strong ETag matches only itself, while a weak one
    matches either form. Otherwise Last-Modified is compared, giving null if either response lacks it.
    """
    stored_etag = header_value(stored_headers, "etag")
    new_etag = header_value(new_headers, "etag")
    etags_match = F.coalesce(
        (stored_etag == new_etag) | (F.concat(F.lit("W/"), stored_etag) == new_etag),
        F.lit(False),
    )
    dates_match = header_value(stored_headers, "last-modified") == header_value(
        new_headers, "last-modified"
    )
    return F.when(new_etag.isNotNull(), etags_match).otherwise(dates_match)
