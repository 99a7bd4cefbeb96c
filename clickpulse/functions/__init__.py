"""Column expressions shared by the jobs: text cleanup, strict number parsing,
event-time arithmetic, report formatting and the visitor bitmap hash."""
