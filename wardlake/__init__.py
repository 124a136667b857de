"""wardlake: hospital, claims and mortality analytics on Spark DataFrames.

The package turns raw operational extracts of a hospital (patients, visits,
diagnoses, labs, prescriptions, appointments, bills, claims, payments), a
county-level mortality export and Medicare claim files into curated data
products, scores their quality, finds and masks personal identifiers, and
analyses a data-product catalog.

Layout:

* ``functions``  Column expressions (dates, text parsing, privacy transforms).
* ``sources``    Readers for raw tables and files, and the table sinks.
* ``operators``  DataFrame-to-DataFrame building blocks, one per computation.
* ``plans``      Jobs of ``(spark, data_dir)`` that read tables, build a
  product, publish it and return the result.
* ``streaming``  Structured Streaming jobs for arriving files.
"""

__version__ = "0.1.0"
