"""Named analyses over a folder of tables.

Every function here takes ``(spark, tables_dir)``, reads the Parquet tables it
needs from that folder and returns a DataFrame; nothing is collected."""
