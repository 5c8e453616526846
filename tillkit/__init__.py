"""tillkit: retail analytics for a chain of sandwich-and-coffee shops, as Spark jobs.

The package cleans raw shop tables into staged models, loads order and order-item
facts (in full or incrementally), computes business metrics, checks data quality,
keeps a run log with reports, and recommends products.

Layout:

* ``sources``   - declared schemas, raw-table readers, seed CSV loading, stored tables.
* ``functions`` - column-level helpers (money, surrogate keys, seeded hashes).
* ``operators`` - DataFrame -> DataFrame building blocks, one module per area.
* ``plans``     - whole jobs over a folder of raw tables, each ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of the loads and the run log.
"""

__version__ = "0.1.0"
