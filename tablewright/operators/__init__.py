"""General-purpose, dataset-agnostic DataFrame operators."""
