"""Reports and analyses over the star schema."""
