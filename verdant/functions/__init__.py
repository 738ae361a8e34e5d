"""Column expressions: built-in Spark functions composed into the rules the jobs need."""
