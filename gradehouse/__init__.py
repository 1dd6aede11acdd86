"""A school's data warehouse on PySpark: star schema, quality gate, reports and feeds."""
