"""Sales, pricing and profit analytics. Uses the latest version of each order and line, regardless of status."""
