"""Ready-made jobs: each reads a folder of tables and returns a DataFrame."""
