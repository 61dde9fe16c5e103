"""Multi-table pipeline jobs for the lake's bronze, silver and gold layers."""
