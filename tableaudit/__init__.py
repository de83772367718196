"""tableaudit: data-quality checks, profiles and run history as Spark jobs.

The package profiles tables of any schema, checks them against versioned
rules, samples the rows that break those rules and keeps a queryable run
history. Every operator is a DataFrame transformation made of built-in Spark
functions.
"""

__version__ = "0.1.0"
