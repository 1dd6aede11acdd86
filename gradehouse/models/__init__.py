"""Statistical models of grades and students, fitted on Spark."""
