"""Product-review and credit-risk analytics on Apache Spark.

``functions`` contains column expressions, ``operators`` contains DataFrame transformations, and
``sources`` contains readers and writers. ``plans`` and ``streaming`` compose these into jobs.
``shelfscore.jobs`` lists every job.
"""

__version__ = "0.1.0"
