"""Ready-to-run jobs. Each takes ``(spark, folder)``, where ``folder`` holds the stored tables
(``<folder>/<table>.parquet``), and returns a DataFrame; nothing is collected to the driver."""
