"""I/O for input tables, CSV deliveries, materialized tables and run outputs."""
