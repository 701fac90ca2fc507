"""Data sources and sinks: datasets, file directories, the warehouse and the SQL catalog."""
