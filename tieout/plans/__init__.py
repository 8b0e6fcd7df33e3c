"""Reconciliation jobs, written as functions that take DataFrames and books and return DataFrames."""
