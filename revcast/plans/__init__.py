"""revcast subpackage."""
