"""DuckDB reference query for the export jobs: the original snapshot with NaN replaced by null."""

from rotorwear.plans.common_sql import ARCHIVE

EXPORTED_SNAPSHOT = ARCHIVE
