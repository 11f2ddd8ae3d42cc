"""Named jobs over a folder of tables.

Each public function takes ``(spark, tables_dir)``, reads the tables it
needs from ``tables_dir`` (one Parquet table per name) and returns a
DataFrame. Jobs that write (the router, loader, lander and profile upsert)
write under the session's shared checkpoint folder and return what they
read back.
"""
