"""Jobs over a tables folder, each taking (spark, tables_dir, ...), with SQL statements of their results."""
