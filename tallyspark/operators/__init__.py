"""DataFrame operators over the long billing fact table."""
