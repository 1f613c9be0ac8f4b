"""Sources and sinks: files, stored tables, the raw zone, databases and the catalog."""
