"""Business reports. Each takes a stored warehouse or a raw extract as its ``data_dir``."""
