"""Ready-to-run jobs: each takes ``(spark, data_dir)``, reads the stored tables
from ``data_dir`` and returns the job's result DataFrame."""
