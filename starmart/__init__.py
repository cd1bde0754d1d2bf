"""starmart: an e-commerce star-schema warehouse and its reports, built on Spark.

Raw marketplace tables (orders, lines, payments, reviews, customers, products,
sellers, marketing leads and won deals) become twelve dimensions, two facts and
a data-quality table.  Sales, delivery, satisfaction and lead-conversion reports
read those tables.  Everything is expressed with DataFrame operations and
built-in Spark expressions, so Catalyst plans the work and it scales with the
cluster.

Entry points:

* :mod:`starmart.sources` reads the raw sources and stores or loads a warehouse.
* :mod:`starmart.plans` builds dimensions, facts, views, reports and checks.
* :mod:`starmart.streaming` keeps two reports current from streamed inputs.
* :mod:`starmart.queries` offers every job as ``job(spark, source_dir)``.
"""

__version__ = "0.1.0"
