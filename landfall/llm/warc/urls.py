"""URL escaping for WARC headers and URL canonicalization for index keys."""

import re
from urllib.parse import quote, urlsplit

_DEFAULT_PORTS = {"http": 80, "https": 443}


def escape_target_uri(url: str | None) -> str:
    """Percent-encode ASCII whitespace and control characters to prevent header injection."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def url_key(url: str) -> str:
    """Return the SURT form, such as `com,example)/page?a=1`, which sorts a domain's pages together.

    Ignores the scheme, `www.`, user info, default port, case, query parameter order and fragment.
    A URL without a parseable host is only lowercased.
    """
    url = url.lower()
    try:
        parts = urlsplit(url)
        host, port = parts.hostname, parts.port
    except ValueError:
        return url
    if not host:
        return url
    labels = re.sub(r"^www\d*\.", "", host).rstrip(".").split(".")
    port_suffix = "" if port in (None, _DEFAULT_PORTS.get(parts.scheme)) else f":{port}"
    query = f"?{'&'.join(sorted(parts.query.split('&')))}" if parts.query else ""
    return f"{','.join(reversed(labels))}{port_suffix}){parts.path or '/'}{query}"
