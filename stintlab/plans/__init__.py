"""Jobs: functions of (spark, tables_folder) that read the stored tables and run one query each."""
