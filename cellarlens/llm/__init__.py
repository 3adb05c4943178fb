"""Operators for preparing language-model training data.

Each module holds one operator as DataFrame functions plus a job
``job(spark, data_dir)`` that applies it to a whole table. Nothing else in
the package imports this subpackage.
"""
