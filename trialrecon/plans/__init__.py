"""Jobs that compose the operators over a folder of export tables."""
