"""Jobs that load, publish and track the daily customer drops."""
