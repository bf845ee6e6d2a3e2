"""Count users per favourite colour from a log of `user,colour` lines."""
