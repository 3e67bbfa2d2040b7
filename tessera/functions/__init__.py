"""Column expressions shared by the jobs: money, text and time handling."""
