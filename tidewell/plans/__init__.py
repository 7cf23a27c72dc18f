"""Jobs of (session, folder of tables) returning DataFrames, with the SQL that restates them."""
