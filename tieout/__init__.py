"""Reconcile a company's transactions against its banks' statements on Apache Spark."""
