"""Entry points that run each job on a folder of landing-zone tables: ``plan(spark, folder)``.

A plan returns a DataFrame and never writes to its input folder. Anything its job persists goes to a
new namespace under ``spark.checkpoint.dir``. Many plans also verify a guarantee of their job, such
as rejecting invalid input or restarting safely, and fail if it does not hold.
"""
