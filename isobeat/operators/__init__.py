"""Generic DataFrame operators with no crime- or weather-specific logic."""
