"""Web-server access-log analytics on Apache Spark."""
