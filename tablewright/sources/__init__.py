"""Data I/O: the input catalog, lossless file formats and atomically published tables."""
