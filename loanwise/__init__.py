"""loanwise: a Spark-native lending analytics engine.

It turns borrower, loan and repayment tables into one row of features per
loan, sets bad records aside with their reasons, trains and cross-validates a
default-probability model with Spark ML, tunes its decision threshold and risk
bands, scores new loans in batch or with Structured Streaming, and evaluates
stored scores against observed outcomes.

Every operator is a DataFrame-in, DataFrame-out function; the ``plans`` package
composes them into jobs and ``jobs`` exposes one entry point per job that
reads the lending tables from a directory.
"""

__version__ = "0.1.0"
