"""User, product and revenue reports. Each takes Silver or Gold data and returns a DataFrame."""
