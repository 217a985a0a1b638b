"""CRM deal analytics on Spark."""
