"""The jobs: functions of (spark, tables_dir) returning a DataFrame, grouped by feed and purpose."""
