"""Models fitted to the sensor network's historical data."""
