"""Validation, KPIs and fact tables for a store chain, on Apache Spark."""
