"""Data quality audits, profiling and schema discovery for the flat sources."""
