"""Customer analytics: profiles, households, RFM scoring and retention."""
