"""End-to-end jobs. Each takes ``(spark, folder)``, reads the tables of that folder
and returns its result as a DataFrame; jobs that write tables write them under a
fresh run folder of the shared work folder (``spark.checkpoint.dir``)."""
