"""Retail sales: one flat file of invoice lines, a staging table and five normalized tables."""
