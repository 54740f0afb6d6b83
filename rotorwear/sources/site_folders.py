"""Directory naming for outputs partitioned by site.

Standard site codes are used as is. Other strings are hashed, so that ``AVO``, ``Avo``, ``AVO ``, the empty
string and null never collide on any file system. The original site value is kept as a column in the data files.
"""

import hashlib
import re

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, sha2, when

_PLAIN_SITE_CODE_PATTERN = "[A-Z0-9]{1,64}"


def site_key(site_column: str) -> Column:
    """Return the expression for the ``site_key`` partition column."""
    site = col(site_column)
    return (
        when(site.isNull(), "none")
        .when(site.rlike(rf"\A{_PLAIN_SITE_CODE_PATTERN}\z"), site)
        .otherwise(concat(lit("other-"), sha2(site, 256)))
    )


def site_folder(root: str, site: str | None) -> str:
    """Return a site's partition directory under ``root``, consistent with :func:`site_key`."""
    if site is None:
        return f"{root}/site_key=none"
    if re.fullmatch(_PLAIN_SITE_CODE_PATTERN, site):
        return f"{root}/site_key={site}"
    return f"{root}/site_key=other-{hashlib.sha256(site.encode()).hexdigest()}"
