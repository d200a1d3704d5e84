"""URL helpers as column expressions: catalogue IDs, file extensions and asset paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def item_id(url: Column | str) -> Column:
    """The first run of ASCII digits right after a '/', kept as text; null when none."""
    return F.nullif(F.regexp_extract(_c(url), r"/([0-9]+)", 1), F.lit(""))


def url_path_part(url: Column | str) -> Column:
    """The URL with everything from the first '?' or '#' removed."""
    return F.regexp_replace(_c(url), r"[?#].*$", "")


def asset_extension(url: Column | str, default: str = "bin") -> Column:
    """Trailing ASCII alphanumeric run after the last '.' of the URL path's final segment.

    Case is kept.  A final segment without a dot, or a dot followed by nothing
    alphanumeric at the end, gives ``default``.
    """
    segment = F.substring_index(url_path_part(url), "/", -1)
    after_dot = F.when(F.instr(segment, ".") > 0, F.substring_index(segment, ".", -1))
    ext = F.regexp_extract(after_dot, r"([A-Za-z0-9]+)$", 1)
    return F.when(after_dot.isNull() | (ext == ""), F.lit(default)).otherwise(ext)


def safe_key(col: Column | str) -> Column:
    """True when a path component holds no path separator."""
    c = _c(col)
    return ~(c.contains("/") | c.contains("\\"))


def asset_path(cls: Column | str, source: Column | str, id_: Column | str, url: Column | str) -> Column:
    """``<class>/<source>_<id>.<ext>``, the file an asset is saved under."""
    return F.concat(_c(cls), F.lit("/"), _c(source), F.lit("_"), _c(id_), F.lit("."), asset_extension(url))
