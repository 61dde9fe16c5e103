"""Site traffic and clickstream analytics."""
