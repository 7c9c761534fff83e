"""DataFrame operators: universe, factors, accounts, portfolio, bars and signals."""
