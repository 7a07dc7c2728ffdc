"""Star schema table definitions, and the jobs that load and maintain the tables."""
