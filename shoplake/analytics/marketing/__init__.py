"""Marketing analytics: channel attribution, campaign performance and reach."""
