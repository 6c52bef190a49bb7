"""The banking jobs: staging, dimensions, facts, the daily load and reports."""
