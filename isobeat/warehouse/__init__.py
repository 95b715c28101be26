"""DataFrame transformations that define the tables of the star schema."""
