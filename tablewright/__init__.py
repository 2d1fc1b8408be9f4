"""Normalize wide, messy flat tables into validated relational models with Apache Spark."""
