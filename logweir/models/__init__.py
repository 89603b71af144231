"""Models trained on log data: latency, errors, traffic, client segments and routes."""
