SELECT * FROM latest
