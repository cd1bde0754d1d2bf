"""The warehouse and what reads it.

* :mod:`~starmart.plans.dimensions`, :mod:`~starmart.plans.summaries` and
  :mod:`~starmart.plans.facts` build the star schema from the sources.
* :mod:`~starmart.plans.warehouse` holds the tables of a session and the full
  refresh; :mod:`~starmart.plans.audit` checks a stored refresh.
* :mod:`~starmart.plans.views` and :mod:`~starmart.plans.reports` answer the
  dashboard questions; :mod:`~starmart.plans.pages` groups them by page.
* :mod:`~starmart.plans.quality` measures the sources and the model.
* :mod:`~starmart.plans.oracle` serves the independent DuckDB statements in
  ``sql/`` that the tests compare against.
"""
