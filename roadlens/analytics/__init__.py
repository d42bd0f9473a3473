"""Traffic, crash and speed camera placement analytics built on the warehouse tables."""
