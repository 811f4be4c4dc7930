"""Batch jobs, one per module. Every job is a function that takes ``(spark, data_dir)``.

Jobs that persist tables also take ``output_dir``. If a job can be expressed in plain SQL, the
reference query is stored next to the module as a ``.sql`` file, and the tests compare their results.
"""
