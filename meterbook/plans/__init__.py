"""Ready-to-run jobs: each binds stored tables under a root folder to an operator.

A job is ``job(spark, root) -> DataFrame``; the report parameters (ranges,
``now``, zones, limits) are the product's defaults and are keyword arguments.
"""
