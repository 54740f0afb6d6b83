"""Jobs and reports that read from a data directory; see ``sources.fleet.FleetData`` for its layout.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs also write their results to
``output_dir`` or, by default, to a new directory in shared storage. Each ``*_sql`` module holds the
DuckDB SQL reference queries that the tests compare its sibling module's results against.
"""
