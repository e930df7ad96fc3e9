"""Loading, publishing and tracking customer data."""
