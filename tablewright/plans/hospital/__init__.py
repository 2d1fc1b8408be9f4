"""Pipelines that normalize a flat file of ICU encounters into eleven hospital tables."""
