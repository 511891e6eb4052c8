"""Models trained on orders, traffic and titles."""
