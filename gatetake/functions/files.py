"""Column expressions for file paths, names and contents."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatetake.functions.text import blank_to_null, matches_regex

# File extensions by content type, with a fallback for unknown types.
EXTENSIONS = {
    "application/json": ".json",
    "application/pdf": ".pdf",
    "text/csv": ".csv",
    "text/html": ".html",
    "text/plain": ".txt",
    "text/xml": ".xml",
}
UNKNOWN_EXTENSION = ".bin"

_GLOB_TOKEN_PATTERN = re.compile(r"\[(!?)([^\]]+)\]|.", re.DOTALL)
_WILDCARDS = {"*": "[^/]*", "**": "(?s:.*)", "?": "[^/]"}


def matches_glob(path: Column | str, pattern: str) -> Column:
    """Check whether the full path matches a glob. `*`, `?` and `[a-z]` match within a segment; `**` is recursive."""

    def token_to_regex(token: re.Match) -> str:
        negated, char_class = token.groups()
        if char_class:
            return f"[{'^/' if negated else ''}{'-'.join(map(re.escape, char_class.split('-')))}]"
        return _WILDCARDS.get(token[0], re.escape(token[0]))

    return matches_regex(
        path,
        _WILDCARDS["**"].join(
            _GLOB_TOKEN_PATTERN.sub(token_to_regex, part)
            for part in pattern.split("**")
        ),
    )


def base_name(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)


def content_sha256(content: Column | str) -> Column:
    """Return the SHA-256 digest of binary content as lowercase hex."""
    return F.sha2(content, 256)


def decode_utf8_lossy(content: str) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(F.col(content).cast("string"))


def snapshot_file_name(
    source: str, fetched_at: str, content_type: str, url: str
) -> Column:
    """Build `<source>_<yyyyMMdd_HHmmss><extension>`, inferring the extension from the content type, then the URL."""
    mime_extensions = (
        F.when(matches_regex(content_type, rf"(?is)\s*{mime_type}\s*(;.*)?"), ext)
        for mime_type, ext in EXTENSIONS.items()
    )
    url_path = F.regexp_extract(url, r"\A\w+://[^/?#]*([^?#]*)", 1)
    url_extension = blank_to_null(F.regexp_extract(url_path, r"[^/](\.[^./]+)\z", 1))
    # Avoid date_format: it converts TIMESTAMP_NTZ through the session time zone, shifting times in DST gaps.
    timestamp = F.translate(
        F.substring_index(F.col(fetched_at).cast("string"), ".", 1), " -:", "_"
    )
    extension = F.coalesce(*mime_extensions, url_extension, F.lit(UNKNOWN_EXTENSION))
    return F.concat(source, F.lit("_"), timestamp, extension)
