"""Column expressions shared by the jobs: text splitting, times, JSON, reports."""
