"""The summary report and its supporting breakdowns."""
