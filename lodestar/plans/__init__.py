"""End-to-end batch jobs.  Each ``*_query(spark, folder)`` reads the tables it needs from
``folder`` and returns its result; the underlying operators take DataFrames."""
