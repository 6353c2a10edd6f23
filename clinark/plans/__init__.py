"""Clinical plans: table cleaners, the wide-table join, reports and batch jobs."""
