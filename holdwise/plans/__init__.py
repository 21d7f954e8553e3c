"""Named jobs over the landed tables, one function per job taking (spark, base_dir)."""
