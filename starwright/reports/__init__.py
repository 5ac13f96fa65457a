"""Sales reports. Each order line is counted exactly once, with keys resolved as in the catalog."""
