"""Language identification with a byte-level recurrent network."""
