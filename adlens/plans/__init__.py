"""End-to-end jobs: each reads the tables under a base folder, runs operators,
writes what the job publishes, and returns its result as a DataFrame."""
