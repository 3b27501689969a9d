"""Subscriber retention analytics on PySpark: ingestion, reports, statistics, churn models and streaming."""
