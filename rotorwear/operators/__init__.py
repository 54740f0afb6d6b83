"""DataFrame transformations. All input sources are supplied by the caller.

Three rules limit data skew when one turbine, farm or site accounts for much of a table:

* Window partitions cover a turbine's daily or monthly aggregates, or one day or month of its readings,
  but never its full reading history.
* Dimension tables have no broadcast hint. Spark broadcasts them automatically while their files are
  small, and otherwise uses a shuffle join with adaptive skew handling.
* Ranks and exact quantiles use ``ranking`` and ``quantiles``, which distribute each group across tasks.
"""
