"""Reading the stored tables and the raw request log under declared schemas."""
