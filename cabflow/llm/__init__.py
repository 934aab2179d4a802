"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents or web pages. Every
operator takes DataFrames, leaves partitioning and shuffles to Spark, and runs
numpy only on the rows that Spark hands to a task.
"""
