"""Readers and writers at the edges: landed tables, the listings CSV, API responses, the message
topic (file transport or Kafka) and the serving warehouse (catalog or JDBC)."""
