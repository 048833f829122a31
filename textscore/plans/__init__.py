"""Jobs: one function per report or table job, each taking (spark, folder of tables)."""
