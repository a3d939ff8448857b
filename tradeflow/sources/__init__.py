"""Raw sources, the layered catalog (raw, harmonized, analytics) and stored
tables that switch to new contents only once they are complete."""
