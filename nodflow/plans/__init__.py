"""Table-level jobs: each reads a tables folder, runs operators and returns a DataFrame."""
