"""Account balances from a log of JSON transactions."""
