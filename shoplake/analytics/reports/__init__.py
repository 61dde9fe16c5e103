"""Daily business reports and their intermediate steps. They expect silver tables and do not deduplicate their input."""
