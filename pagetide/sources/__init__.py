"""Data sources and sinks: input directories, warehouse tables, the pageviews API and JDBC."""
