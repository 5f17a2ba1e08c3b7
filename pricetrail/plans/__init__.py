"""End-to-end jobs. Each job takes (spark, root), reads the stored tables under root and
returns its result DataFrame; jobs that write take their target paths as arguments."""
