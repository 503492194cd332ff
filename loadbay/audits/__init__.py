"""Read-only data quality and reconciliation reports for files, table copies and stores."""
