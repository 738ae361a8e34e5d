"""End-to-end jobs. Each ``*_job`` or query function reads the raw tables of a
data folder and returns a DataFrame; jobs that persist results write below a
fresh run folder in the shared storage named by ``spark.checkpoint.dir``."""
