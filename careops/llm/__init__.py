"""Preparation of text corpora for training language models.

Each module holds one operator: functions from DataFrame to DataFrame, and a
job of the form ``job(spark, folder)`` that applies the operator to a table of
that folder. Nothing else in the library imports this package.
"""
