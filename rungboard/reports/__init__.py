"""DataFrame transformations that report on exports, ratings, players, tournaments and factions."""
