"""Reading inputs and writing analytical tables."""
