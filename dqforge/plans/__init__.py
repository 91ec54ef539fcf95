"""Complete jobs over a folder of tables, one function per job taking ``(spark, folder)``."""
