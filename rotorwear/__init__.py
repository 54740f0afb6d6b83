"""Wind-turbine fatigue and blade-erosion analytics on Spark.

* ``schemas`` and ``session``: fleet table schemas, and Spark session and shared storage setup.
* ``functions``: column expressions such as tip speed, air density and icing.
* ``sources``: readers and writers for the fleet tables.
* ``operators``: DataFrame transformations.
* ``models``: severity and power models, with tuning and diagnostics.
* ``plans``: end-to-end jobs and reports that read from a data directory.
* ``streaming``: jobs that incrementally update stored tables as files arrive.
"""

__version__ = "0.1.0"
