"""Session analytics for e-commerce clickstream data, built on PySpark.

Each layer depends only on the layers listed above it:

* ``functions``: column expressions that parse the log's string fields.
* ``storage``: scratch storage and Parquet tables organized by task, day and batch.
* ``sources``: readers for the log, users, tasks, raw feed and task database.
* ``operators``: reusable DataFrame transformations.
* ``plans`` and ``streaming``: the jobs, each a function of ``(spark, source)``.
"""

__version__ = "0.1.0"
