"""Layer jobs composed from the operators: bronze, silver, gold and the full layered load."""
