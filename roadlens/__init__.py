"""Road-traffic and road-safety analytics on Spark."""
