"""DataFrame-to-DataFrame operators over the sensor tables."""
