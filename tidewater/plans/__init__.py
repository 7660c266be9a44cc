"""Named jobs: each reads the raw tables from a folder and returns its result DataFrame."""
