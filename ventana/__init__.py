"""ventana: sales-ledger analytics on Apache Spark.

The library turns invoice-line sales data (a typed ledger of CSV uploads) into
dashboard reports, data-quality profiles and cross-sell scores.  Every report is
a ``DataFrame -> DataFrame`` operator built from Spark SQL expressions so that
Catalyst can prune, push down and plan it for any cluster size.

Layout:

* ``functions``  -- column expressions (cleaning, month keys, exact rounding).
* ``sources``    -- table readers, the CSV-upload parser and the versioned ledger store.
* ``operators``  -- the reports, profiles, scorers and the cross-sell model.
* ``plans``      -- jobs that read tables from a folder and run operators end to end.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["schema"]
