"""Jobs: each reads the raw tables it needs from a data folder, builds one result
and returns it as a DataFrame. Jobs that make a curated product also publish
it as a table stamped with ``_processed_at`` and return the published rows.

Every job has the signature ``job(spark, data_dir, ...)``; ``as_of`` is the
reporting instant the products are built for.
"""

# Reporting instant of the standard product build (UTC).
DEFAULT_AS_OF = "2025-01-15T00:00:00+00:00"
