"""The driver and vehicle tables, and the rules for merging feeds into them."""
