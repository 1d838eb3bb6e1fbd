"""Reading and writing tables: the only place that touches storage."""
