"""Jobs about single players: form, presence, impact and likeness."""
