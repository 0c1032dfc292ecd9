"""Jobs: each reads the tables it needs from a data folder and returns a DataFrame."""
