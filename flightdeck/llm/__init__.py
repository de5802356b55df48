"""Text-corpus preparation: the steps that turn crawled pages into token files.

Each module holds one operator with a general interface over any DataFrame and
one job that takes ``(spark, root)``, where ``root`` is the folder with the
tables ``documents``, ``pages`` and ``benchmark`` as Parquet.

Python runs as Arrow functions inside Spark's own tasks. A module that needs a
vocabulary file takes its path; the file must be readable at that path on
every executor.
"""
