"""End-to-end tables: the click table, daily metrics, top lists, reports,
incremental loads, checks and analyses, each as a DataFrame plan."""
