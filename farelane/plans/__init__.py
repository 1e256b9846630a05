"""Jobs and named datasets built from a folder of trip tables."""
