floor({column} / 1e-9 + pi())
