"""ledgerline: a Spark-native transaction integration and data-quality engine.

Raw bank deliveries (transactions plus customer, account, merchant and channel
masters) are standardized, checked by eight ordered data-quality rules, split
into a quarantine and a star schema (four dimensions and one fact), and audited
run by run with a stored event-time cursor for incremental loads.  Reports over
the mart and the audit tables are plain DataFrames.

Layout:

* ``schemas``      typed schemas of every table
* ``functions``    column expressions (standardization, rounding, hashing)
* ``sources``      reading tables with declared schemas, the on-disk store
* ``operators``    DataFrame-to-DataFrame steps (staging, rules, keys,
                   dimensions, fact, reports, defect injection)
* ``plans``        audited runs composed from the operators (full,
                   incremental, replay, multi-load backfills, cursors)
* ``streaming``    the file-stream form of the job
* ``jobs``         ready-made jobs over a folder of Parquet tables
"""

__all__ = ["schemas"]
