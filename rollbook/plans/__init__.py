"""Batch jobs, organised into one package per domain.

Each package's `jobs` module defines its entry points, which take a SparkSession and a data directory.
The other modules in the package contain the DataFrame transformations that those jobs use.
"""
