"""Film and series catalog jobs: normalize a flat file with four comma-separated list columns into ten tables."""
