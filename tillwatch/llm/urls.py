"""Extract URL components. Parsing is lenient because crawled URLs are often malformed."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, translate

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``. Empty for a null URL or one without ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)
